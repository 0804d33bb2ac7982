"""Small synthetic test tables with many ties, boundary values, nulls and malformed values."""

import json
import random
from datetime import datetime, timedelta
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfscope.schemas import CARD_FIELDS
from tests.support import get_data_dir

BRAND_KEYWORD_ROWS = [
    (5, "astro leaf", "Sundrel"),
    (-1, "rab", "Kasuno"),
    (7, "velmora", "Velmora"),
    (8, "ocerra", "Ocerra"),
    (20, "araucênia", "Araucênia"),
    (21, "araucênia", "Araucênia"),
    (30, "d.k's (x)", "D'ravik"),
    (31, "unused", "Unused"),
]
BRAND_ALIAS_ROWS = [(1, "trilha", "Velmora"), (2, "fino", "Plurilux")]
TERMS = ["ssd", "para", "para o", "encaixa ", "peça", "capa", "capa", "c++", "-kit"]

_LONG_TITLE = "Velmora " + " ".join(f"w{number}" for number in range(24))
TITLES = [
    *(
        f"Notebook Velmora Trilha AB{n}00C Corvex C5 8GB 256GB Janux Azul"
        for n in range(3)
    ),
    *["Notebook Ocerra XY123Z Tavrin T7 16GB"] * 4,
    "notebook  VELMORA trilha ab000c corvex c5 8gb 256gb azul janux",
    "Notebook Velmora Trilha AB000C Corvex C5 8GB 256GB Janux",
    "Notebook Velmora Trilha AB000C Corvex C5 8GB 256GB Janux Azul Novo",
    _LONG_TITLE,
    _LONG_TITLE + " extra more",
    _LONG_TITLE.replace("w3 ", "other "),
    'ARAUCÊNIA 🔥\t"Pinhal"\n\\ Paraíba',
    "Araucênia pará Velmora",
    "Velmora Trabalho 256ssd ssd_1 encaixa",
    "Ocerra SSD/256 encaixa na pasta",
    "PEÇA para o Velmora",
    "Ocerra c++x a-kit",
    "Ocerra c++ -kit encaixa ",
    "Astro Leaf D.K's (X)",
    "d.k's (x) ～",
    "d.k's (x) \U0001f600",
    "Trilha Ultrafino",
    "",
    " ",
    None,
]
SELLERS = ["Loja A"] * 4 + [
    "Loja B",
    "LOJA B",
    "Loja B ",
    "Ápice",
    "～",
    "😀",
    "",
    " ",
    None,
]
BRAND_TEXTS = [None] * 6 + ["VELMORA", " ocerra do brasil", "Sem marca", ""]
PRICE_TEXTS = [
    *["1.000", "1.800", "1.900", "2.000", "2.200", "2.000,50", "5.000", "10.000"] * 4,
    *[
        "999,99",
        "10.000,01",
        "499",
        "500",
        "0",
        "-0",
        "-2.000",
        " 3.000\n",
        "\xa03.000",
        "2e3",
    ],
    *[
        "1e999",
        "R$ 2.000",
        "2d",
        "2_600",
        "NaN",
        "Infinity",
        "1,2,3",
        "٢٠٠٠",
        "",
        None,
        None,
    ],
]
RATING_TEXTS = [
    "4.5",
    "4,8 ou",
    "4,8 ou 5",
    "4,6 OU",
    " 4.9\t",
    "7",
    "-1",
    "nan",
    "5K",
    "",
    None,
]
SALES_TEXTS = [
    *[
        "99",
        "+100 vendidos",
        "499",
        "+500",
        "+1.7 mil",
        "+1.000",
        "5K",
        "10 MIL",
        "4.5",
        "em",
        "",
    ],
    *["Kit com 2", "9" * 30, "9" * 17 + "k", "0" * 30 + "7", None],
]
STORED_BRANDS = ["Velmora"] * 4 + [
    "Ocerra",
    "Ocerra",
    "Araucênia",
    "VELMORA",
    "Unknown",
    "",
    None,
]
STORED_PRICES = [
    1500.0,
    1999.99,
    2000.0,
    2000.01,
    2500.5,
    4000.0,
    5000.0,
    6000.0,
    8000.0,
] * 3
STORED_PRICES += [0.0, -5.0, 0.01, 90000.0, None]
STORED_RATINGS = [0.0, 3.3, 4.0, 4.5, 4.5, 4.7, 5.0, 8.0, -1.0, None]

# The first crawl falls in New York's DST gap. Several crawl intervals are exactly at a threshold.
_FIRST_CRAWL_TIME = datetime(2025, 3, 9, 2, 30)
_CRAWL_OFFSETS = [
    (0, 0),
    (0.5, 0),
    (1, 0),
    (7, 0),
    (8, 0),
    (15, 1),
    (30, 0),
    (52, 0),
    (59, 0),
]
CRAWL_TIMESTAMPS = [
    _FIRST_CRAWL_TIME + timedelta(days=days, microseconds=micros)
    for days, micros in _CRAWL_OFFSETS
]


def file_of(crawl: datetime) -> str:
    """Return the batch file name for a crawl timestamp."""
    return f"listings_{crawl:%Y%m%d_%H%M}.jsonl"


def _generate_card(choice) -> dict:
    item = choice(
        [f"/item-{number}" for number in range(40)] + ["/hot"] * 15 + ["", None]
    )
    return {
        "name": choice(TITLES),
        "brand": choice(BRAND_TEXTS),
        "seller": choice(SELLERS),
        "reviews_rating_number": choice(RATING_TEXTS),
        "sales_bucket": choice(SALES_TEXTS),
        "old_money": choice(PRICE_TEXTS),
        "new_money": choice(PRICE_TEXTS),
        "url": item if item is None else item + choice(["", "?a=1#b", "#c?d"]),
    }


def _generate_raw_listings(rng: random.Random) -> list[dict]:
    cards = [_generate_card(rng.choice) for _ in range(500)]
    rows = []
    for line_id in rng.sample(range(-(2**62), 2**62, 2**40), 900):
        crawl = rng.choice(CRAWL_TIMESTAMPS)
        file = rng.choice(
            [file_of(crawl)] * 12 + ["late [1] 100%+.jsonl", "x.jsonl.tmp", "gone"]
        )
        card = rng.choice(cards) | {"reviews_rating_number": rng.choice(RATING_TEXTS)}
        rows.append(
            {"line_id": line_id, "source_file": file, "crawled_at": crawl, **card}
        )
    return rows


def _generate_stored_listings(rng: random.Random) -> list[dict]:
    choice = rng.choice
    rows = [
        {
            "name": choice(TITLES),
            "brand": choice(STORED_BRANDS),
            "seller": choice(SELLERS),
            "reviews_rating_number": choice(STORED_RATINGS),
            "sales_bucket": choice(SALES_TEXTS),
            "old_money": choice(STORED_PRICES),
            "new_money": choice(STORED_PRICES),
            "_source": choice(["/a", "", None]),
            "source_file": "earlier.jsonl",
            "_datetime": choice(CRAWL_TIMESTAMPS),
        }
        for _ in range(500)
    ]
    return [
        choice(rows) | {"listing_id": listing_id}
        for listing_id in rng.sample(range(-50, 5000), 701)
    ]


def _generate_feed_lines(rng: random.Random) -> list[dict]:
    def make_line(*omitted_fields: str, **overrides) -> str:
        card = {
            key: value
            for key, value in _generate_card(rng.choice).items()
            if key not in omitted_fields
        }
        return json.dumps(card | overrides, ensure_ascii=rng.random() < 0.5)

    files = {
        "sound.jsonl": [make_line() for _ in range(60)]
        + ["", " \t", " " + make_line() + " ", "{}"],
        "titled.jsonl": [
            make_line("name", "seller", title="Ocerra {2}") for _ in range(30)
        ],
        "bare.jsonl": [
            make_line(new_money=2500, reviews_rating_number=4.5, more={"name": [1]})
        ],
        "keyless.jsonl": [make_line("name", "old_money", Name="x") for _ in range(5)],
        "broken.jsonl": [
            make_line(),
            "",
            make_line()[:-1],
            make_line() * 2,
            f"[{make_line()}]",
            "{'a': 1}",
            "null",
        ],
        "blank.jsonl": [""],
    }
    lines = [(file, text) for file, texts in files.items() for text in texts]
    line_ids = rng.sample(range(10**15), len(lines))
    return [
        {"line_id": line_id, "source_file": file, "json_text": text}
        for line_id, (file, text) in zip(line_ids, lines, strict=True)
    ]


def render_card(card: dict) -> str:
    """Render a product card as HTML, omitting null or empty fields."""
    fraction = '<span class="andes-money-amount__fraction">{}</span>'
    templates = {
        "name": '<h2 class="poly-component__title">{}</h2>',
        "brand": '<b class="poly-component__brand">{}</b>',
        "seller": '<span class="poly-component__seller">{}</span>',
        "reviews_rating_number": '<span class="poly-phrase-label">{}</span>',
        "sales_bucket": '<span class="poly-phrase-label">{}</span>',
        "old_money": f'<s class="andes-money-amount andes-money-amount--previous">{fraction}</s>',
        "new_money": f'<span class="andes-money-amount">{fraction}</span>',
        "url": '<a class="ui-search-link" href="{}"></a>',
    }
    parts = [
        templates[key].format(escape(card[key])) for key in CARD_FIELDS if card.get(key)
    ]
    return f'<div class="ui-search-result__wrapper">{"".join(parts)}</div>'


def _generate_result_pages(rng: random.Random) -> list[dict]:
    enabled = '<li class="andes-pagination__button--next">'
    disabled = (
        '<li class="andes-pagination__button--next andes-pagination__button--disabled">'
    )
    offsets = ["51", "51", "101", "151", "0", "1", "051", "1234567890", "x_Desde_51"]
    url_suffixes = [
        "",
        "",
        "",
        *(f"_Desde_{offset}_NoIndex_True" for offset in offsets),
    ]
    pages = []
    for page_id in rng.sample(range(1000), 70):
        crawl = rng.choice(CRAWL_TIMESTAMPS[:4])
        cards = "".join(
            render_card(_generate_card(rng.choice)) for _ in range(rng.randrange(5))
        )
        button = rng.choice([enabled] * 6 + [disabled, f"<!-- {enabled} -->"])
        page = {
            "page_id": page_id,
            "crawled_at": crawl,
            "fetched_at": crawl + timedelta(hours=rng.randrange(3)),
            "url": rng.choice(["/search/a/", "/search/b/"]) + rng.choice(url_suffixes),
            "html": rng.choice([cards + button] * 9 + [None]),
        }
        pages += [page] * rng.choice([1, 1, 3])
    return rng.sample(pages, len(pages))


def _generate_title_labels(rng: random.Random) -> list[tuple]:
    labels = [(rng.choice(TITLES), rng.choice([True, False, None])) for _ in range(80)]
    labels += [("Mesa MESA dobrável", False)] * 4 + [("Monitor dobrável", False)] * 3
    return [
        (label_id, *label)
        for label_id, label in enumerate([*labels, ("Dobrável", True)])
    ]


def _generate_saved_filters(rng: random.Random) -> list[dict]:
    brands = [
        None,
        None,
        [],
        [None],
        ["Velmora", "Velmora", None],
        ["Unknown", "", "Nobody"],
    ]
    levels = [None, None, [], ["0-100", "0-100", None], ["10k+", "500-1k", "High"]]
    return [
        {
            "filter_id": filter_id,
            "brands": rng.choice(brands),
            "price_min": rng.choice([None, -0.0, -10.0, 2000.0, 5000.0]),
            "price_max": rng.choice(
                [None, 0.0, 2000.0, 5000.0, 1.7976931348623157e308]
            ),
            "demand_levels": rng.choice(levels),
            "min_rating": rng.choice([None, 0.0, 4.5, 5.0, 5.5]),
        }
        for filter_id in range(150)
    ]


def _generate_advert_sales(rng: random.Random) -> list[dict]:
    items = [
        *(f"/item-{number}" for number in range(8)),
        "/hot",
        "/never-crawled",
        "",
        None,
    ]
    prices = [2000.0, 1900.0, 1900.01, 1800.0, 1600.0, 1599.99] * 2 + [0.0, None]
    return [
        {
            "sale_id": sale_id,
            "item": rng.choice(items),
            "sold_on": _FIRST_CRAWL_TIME.date() + timedelta(days=rng.randrange(-3, 62)),
            "units": rng.choice([0, 0, 1, 2, 7, 40, -1, None]),
            "price": rng.choice(prices),
            "unit_cost": rng.choice([1200.0] * 6 + [1950.5, 0.0, None]),
        }
        for sale_id in rng.sample(range(-50, 5000), 900)
    ]


def _generate_title_pairs(rng: random.Random) -> list[tuple]:
    labels = [True, False, None]
    return [
        (pair_id, *rng.choices(TITLES, k=2), rng.choice(labels))
        for pair_id in range(90)
    ]


def _tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    landing_files = [
        (file_of(crawl), crawl + timedelta(days=rng.randrange(3)))
        for crawl in CRAWL_TIMESTAMPS
    ]
    edge_case_files = [
        "late [1] 100%+.jsonl",
        "empty.jsonl",
        "x.jsonl.tmp",
        "UPPER.JSONL",
    ]
    first, second, third = map(file_of, CRAWL_TIMESTAMPS[:3])
    return {
        "raw_listings": _generate_raw_listings(rng),
        "stored_listings": _generate_stored_listings(rng),
        "feed_lines": _generate_feed_lines(rng),
        "result_pages": _generate_result_pages(rng),
        "title_labels": _generate_title_labels(rng),
        "landing_files": landing_files
        + [(name, CRAWL_TIMESTAMPS[-1]) for name in edge_case_files],
        "processed_log": [
            (first,),
            (first,),
            (second + " ",),
            (third.upper(),),
            ("",),
            ("lost",),
        ],
        "saved_filters": _generate_saved_filters(rng),
        "advert_sales": _generate_advert_sales(rng),
        "title_pairs": _generate_title_pairs(rng),
        "brand_keywords": BRAND_KEYWORD_ROWS,
        "brand_aliases": BRAND_ALIAS_ROWS,
        "noise_terms": [(term,) for term in TERMS],
    }


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write tuple or dict rows as Parquet tables, using the schemas of the test data."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{get_data_dir('sf0.001')}/{name}.parquet")
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all edge case tables and return their directory."""
    return write_tables(output_dir, _tables(seed))


def write_empty_tables(output_dir: Path) -> str:
    """Write the config and file metadata tables, leaving the fact and label tables empty."""
    empty_tables = (
        "raw_listings",
        "stored_listings",
        "feed_lines",
        "result_pages",
        "title_labels",
    )
    empty_tables += ("advert_sales", "title_pairs")
    return write_tables(output_dir, _tables(1) | dict.fromkeys(empty_tables, []))
