"""Tests for entity resolution of listing titles into products. All titles are synthetic."""

import re
from collections import defaultdict

from pyspark.sql.functions import collect_list, struct

from shelfscope.functions.specs import normalize_title, extract_specs
from shelfscope.operators.catalogue import build_product_catalogue, resolve_titles
from shelfscope.queries import learned
from shelfscope.rules import BRAND_ALIASES, BRAND_KEYWORDS
from shelfscope.schemas import RAW_LISTING_SCHEMA
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    evaluate_column_function,
    create_df,
    read_table_rows,
)

BRAND_DICTIONARY = (*BRAND_KEYWORDS, *BRAND_ALIASES)

# Ground truth: one list of title variants per product.
PRODUCTS = [
    [
        'Notebook Asus X515EA Core i5 8GB 256GB 15.6"',
        "NOTEBOOK  ASUS X515EA I5 8 GB SSD 256 Promoção",
        "x515ea 8gb, melhor que tudo",
        "Notebook X515EA",
    ],
    ["Notebook Asus X515EA Core i5 16GB 512GB", "Asus X515EA 16GB Lote 2"],
    ["Notebook Ideapad S145 Ryzen 5 12GB 1TB", "Lenovo S145 12GB melhor que Dell"],
    ["Capa Notebook Asus X515EA", "capa asus x515ea notebook (novo)"],
    ["Bateria Asus X515EA"],
]


def _create_raw_listings_df(spark):
    titles = [title for product in PRODUCTS for title in product] + [
        PRODUCTS[0][0],
        "🔥",
        "",
        None,
    ]
    rows = [
        {"name": title, "seller": f"shop {index % 3}"}
        for index, title in enumerate(titles)
    ]
    return create_df(spark, RAW_LISTING_SCHEMA, rows)


def test_extracts_specs_from_title(spark):
    cases = {
        'Notebook X515EA Core i7 16GB 512GB 15,6"': ("X515EA", "i7", 16, 512, 15.6),
        "Ryzen 5 RTX3050 SSD/256 8 gb 14 pol": (None, "ryzen 5", 8, 256, 14.0),
        "Celeron 64GB eMMC 4GB": (None, "celeron", 4, 64, None),
        "Corvex C5 2TB": (None, "corvex c5", None, 2048, None),
        "Mochila": (None,) * 5,
    }

    def build_specs_struct(title):
        return struct(*extract_specs(normalize_title(title)).values())

    assert list(
        map(tuple, evaluate_column_function(spark, build_specs_struct, cases))
    ) == list(cases.values())


def test_groups_title_variants_and_separates_configurations_and_accessories(spark):
    titles_df = resolve_titles(_create_raw_listings_df(spark), BRAND_DICTIONARY)
    clusters = titles_df.groupBy("product_id").agg(collect_list("name")).collect()
    assert sorted(sorted(names) for _, names in clusters) == sorted(
        map(sorted, PRODUCTS)
    )


def test_resolves_alternative_title_formats(spark):
    products = [
        [
            "Notebook Dell X515EA i5 8GB 256GB",
            "NOTEBOOK I5-1135G7 8 GB 256 GB DELL X-515EA",
        ],
        [
            "Memória 8GB para Notebook Dell X515EA",
            "Memória 8 GB Compatível com X515EA i5",
        ],
        ["Memória 16GB Dell X515EA"],
        ["Webcam Notebook Dell X515EA Preto", "Dell X515EA Webcam Reposição"],
        [
            "Notebook Acer Aspire 3 Celeron N4020 4GB 128GB",
            "Aspire 3 | Celeron | 128 GB | 4GB",
        ],
        ["Notebook Acer Chromebook 311 Celeron N4020 4GB 128GB"],
        [
            f"Notebook Dell Inspiron 15 i5 {memory} 256GB Prata"
            for memory in ("8GB", "8 GB")
        ],
        [
            "Dell Inspiron 15, i7, 16GB RAM, SSD 1 TB",
            "laptop i7 1255u 16gb/1024gb inspiron 15",
        ],
        [
            "Notebook para Estudo Positivo Celeron 4 GB",
            "Notebook Positivo Celeron 4GB para Estudo",
        ],
    ]
    raw_df = create_df(
        spark,
        RAW_LISTING_SCHEMA,
        [{"name": title} for titles in products for title in titles],
    )
    clusters_df = (
        resolve_titles(raw_df, BRAND_DICTIONARY)
        .groupBy("product_id")
        .agg(collect_list("name"))
    )
    assert sorted(sorted(names) for _, names in clusters_df.collect()) == sorted(
        map(sorted, products)
    )


def test_pairwise_precision_and_recall_on_labelled_pairs(spark):
    metrics = (
        learned.catalogue_accuracy(spark, get_data_dir("sf0.01"))
        .filter("same_product")
        .first()
    )
    assert metrics.pairs > 500 and metrics.precision >= 0.95 and metrics.recall >= 0.9


def test_catalogue_uses_most_frequent_title_and_merges_specs(spark):
    laptops_df = build_product_catalogue(
        _create_raw_listings_df(spark), BRAND_DICTIONARY
    ).filter("kind = 'laptop'")
    assert_rows_equal(
        laptops_df.drop("product_id", "kind"),
        [
            (PRODUCTS[0][0], "X515EA", "Asus", "i5", 8, 256, 15.6, 4, 5, 3),
            (PRODUCTS[1][1], "X515EA", "Asus", "i5", 16, 512, 15.6, 2, 2, 2),
            (PRODUCTS[2][1], "S145", "Lenovo", "ryzen 5", 12, 1024, None, 2, 2, 2),
        ],
    )


def test_every_valid_title_maps_to_exactly_one_product(spark, data_dir):
    names = [card["name"] for card in read_table_rows(data_dir, "raw_listings")]
    valid_names = [name for name in names if re.search(r"[^\W_]", name or "")]

    titles = learned.product_titles(spark, data_dir).collect()
    products = learned.product_catalogue(spark, data_dir).collect()

    assert sorted(row.name for row in titles) == sorted(set(valid_names))
    assert sorted(row.product_id for row in products) == sorted(
        {row.product_id for row in titles}
    )
    assert sum(row.sightings for row in products) == len(valid_names)
    assert len(products) < len(titles)


def test_retitled_adverts_keep_product_id(spark):
    """The catalogue does not use URLs, so they serve as held-out labels for product identity."""
    data_dir = get_data_dir("sf0.01")
    product_by_title = dict(
        learned.product_titles(spark, data_dir)["name", "product_id"].collect()
    )
    titles_by_item = defaultdict(set)
    for card in read_table_rows(data_dir, "raw_listings"):
        if card["url"] and card["name"] in product_by_title:
            titles_by_item[brute_force.item(card["url"])].add(card["name"])

    retitled = [titles for titles in titles_by_item.values() if len(titles) > 1]
    consistent = [
        titles
        for titles in retitled
        if len(set(map(product_by_title.get, titles))) == 1
    ]
    assert len(consistent) >= 0.9 * len(retitled) > 50
