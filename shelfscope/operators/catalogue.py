"""Entity resolution of seller-written titles into a product catalogue."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    length,
    lit,
    md5,
    nullif,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    trim,
    try_divide,
    when,
)

from shelfscope.functions import specs
from shelfscope.functions.words import brand_of, first_named_brand, extract_words
from shelfscope.rules import BrandDictionary
from shelfscope.scaling.groups import salted_lookup
from shelfscope.scaling.rows import with_columns_once
from shelfscope.sources.scratch import checkpoint_eagerly

# Attributes that distinguish products with the same model code. A title may omit any of them.
PRODUCT_ATTRIBUTES = ("brand", "cpu", "ram_gb", "storage_gb", "screen_inches")


def _word_key(words: Column) -> Column:
    return nullif(array_join(sort_array(array_distinct(words)), " "), lit(""))


def _extract_title_attributes(
    brand_counts: DataFrame, dictionary: BrandDictionary
) -> DataFrame:
    """Extract ``family``, ``kind``, ``model`` and attributes from each distinct title with words.

    ``family`` is the blocking key: the model for laptops, the part and compatible model for
    accessories, or the title's word set if it has no model. Hardware specs are null for accessories.
    """
    canonicalized = brand_counts.withColumn("brand", brand_of(col("brand"), dictionary))
    top_brand = F.max(when(col("brand").isNotNull(), struct("count", "brand")))["brand"]
    titles = canonicalized.groupBy("name").agg(
        F.sum("count").alias("sightings"), top_brand.alias("brand")
    )
    normalized_title, leading_words, model = map(col, ("plain", "leading", "model"))
    parsed = with_columns_once(
        with_columns_once(titles, {"plain": specs.normalize_title(col("name"))}),
        {
            "brand": coalesce(first_named_brand(normalized_title, dictionary), "brand"),
            "words": _word_key(extract_words(normalized_title)),
            "leading": specs.leading_words(
                normalized_title, [keyword for keyword, _ in dictionary]
            ),
            **specs.extract_specs(normalized_title),
        },
    )
    is_accessory = specs.is_accessory(
        normalized_title, leading_words, col("cpu"), col("ram_gb")
    )
    classified = with_columns_once(
        parsed.filter("words IS NOT NULL"), {"is_laptop": ~is_accessory}
    )
    is_laptop = col("is_laptop")
    part_key = coalesce(
        _word_key(leading_words), _word_key(specs.trailing_words(normalized_title))
    )
    family = when(is_laptop, model).otherwise(concat(part_key, lit(" for "), model))
    return classified.select(
        "name",
        "sightings",
        coalesce(family, "words").alias("family"),
        when(is_laptop, "laptop").otherwise("other").alias("kind"),
        "model",
        "brand",
        *(
            when(is_laptop, col(attr)).alias(attr)
            for attr in PRODUCT_ATTRIBUTES
            if attr != "brand"
        ),
    )


def _impute_attributes(titles: DataFrame) -> DataFrame:
    """Impute each title's missing attributes from other titles in the same family.

    An attribute with a single value in the family is copied directly. Each title then takes the
    most complete compatible configuration, with ties broken by frequency. To match with an
    equi-join, each configuration is exploded into every combination of null-masked attributes.
    """
    is_consistent = {attr: F.min(attr) == F.max(attr) for attr in PRODUCT_ATTRIBUTES}
    families = titles.groupBy("family").agg(
        *(
            when(is_consistent[attr], F.min(attr)).alias(f"only_{attr}")
            for attr in PRODUCT_ATTRIBUTES
        ),
        (~least(*is_consistent.values())).alias("disputed"),
    )
    known_attrs = struct(
        *(coalesce(attr, f"only_{attr}").alias(attr) for attr in PRODUCT_ATTRIBUTES)
    )
    filled = checkpoint_eagerly(
        salted_lookup(titles, families, ["family"]).select(
            *titles.drop(*PRODUCT_ATTRIBUTES).columns,
            "disputed",
            known_attrs.alias("stated"),
        )
    )

    candidate = col("full")
    choices = (
        (candidate[attr].alias(attr), lit(None).alias(attr))
        for attr in PRODUCT_ATTRIBUTES
    )
    masked_keys = array(*(struct(*fields) for fields in product(*choices)))
    completeness = sum(
        candidate[attr].isNotNull().cast("int") for attr in PRODUCT_ATTRIBUTES
    )
    best_matches = (
        filled.filter("disputed")
        .groupBy("family", col("stated").alias("full"))
        .agg(F.sum("sightings").alias("sightings"))
        .withColumn("stated", explode(masked_keys))
        .groupBy("family", "stated")
        .agg(F.max(struct(completeness, "sightings", "full"))["full"].alias("full"))
    )
    resolved = salted_lookup(filled, best_matches, ["family", "stated"], "left")
    return resolved.withColumn("full", coalesce("full", "stated")).select("*", "full.*")


def _resolve_from_counts(
    brand_counts: DataFrame, dictionary: BrandDictionary
) -> DataFrame:
    """Resolve titles to products from the card ``count`` per ``name`` and raw ``brand``."""
    titles = _impute_attributes(
        checkpoint_eagerly(_extract_title_attributes(brand_counts, dictionary))
    )
    product_id = md5(to_json(struct("kind", "family", *PRODUCT_ATTRIBUTES))).alias(
        "product_id"
    )
    return titles.select(
        "name", product_id, "kind", "model", *PRODUCT_ATTRIBUTES, "sightings"
    )


def resolve_titles(raw: DataFrame, dictionary: BrandDictionary) -> DataFrame:
    """Map each distinct title that has words to a ``product_id`` and its product attributes.

    The brand comes from the first whole-word keyword or product line in the title, falling back to
    the most frequent brand on its cards. The id is a hash of the product's identifying fields, so
    it is stable across runs unless new titles add an attribute.
    """
    return _resolve_from_counts(raw.groupBy("name", "brand").count(), dictionary)


def build_product_catalogue(raw: DataFrame, dictionary: BrandDictionary) -> DataFrame:
    """Return each product's most frequent title, attributes, and title, card and seller counts."""
    card_counts = checkpoint_eagerly(raw.groupBy("name", "brand", "seller").count())
    brand_counts = card_counts.groupBy("name", "brand").agg(
        F.sum("count").alias("count")
    )
    titles = checkpoint_eagerly(_resolve_from_counts(brand_counts, dictionary))
    seller_counts = (
        salted_lookup(card_counts.select("name", "seller"), titles, ["name"])
        .groupBy("product_id")
        .agg(count_distinct("seller").alias("sellers"))
    )
    top_title = F.min(struct(-col("sightings"), length("name"), "name"))["name"]
    products = titles.groupBy("product_id", "kind", *PRODUCT_ATTRIBUTES).agg(
        trim(regexp_replace(top_title, r"(?U)\s+", " ")).alias("canonical_title"),
        F.min("model").alias("model"),
        count("*").alias("titles"),
        F.sum("sightings").alias("sightings"),
    )
    product_cols = [
        "product_id",
        "canonical_title",
        "kind",
        "model",
        *PRODUCT_ATTRIBUTES,
    ]
    return products.select(*product_cols, "titles", "sightings").join(
        seller_counts, "product_id"
    )


def evaluate_catalogue(
    raw: DataFrame, pairs: DataFrame, dictionary: BrandDictionary
) -> DataFrame:
    """Evaluate entity resolution against manually labelled title pairs, with one row per label.

    The pairs' titles are resolved together with the crawled titles, without using their labels.
    The row where ``same_product`` is true gives pairwise precision and recall.
    """
    labelled_pairs = pairs.dropna(subset=["name_a", "name_b", "same_product"])
    pair_titles = labelled_pairs.select(
        explode(array("name_a", "name_b")).alias("name")
    )
    all_titles = raw.select("name", "brand").unionByName(
        pair_titles, allowMissingColumns=True
    )
    products = checkpoint_eagerly(
        resolve_titles(all_titles, dictionary).select("name", "product_id")
    )
    for side in "ab":
        renamed = products.toDF(f"name_{side}", f"product_{side}")
        labelled_pairs = salted_lookup(labelled_pairs, renamed, [f"name_{side}"])
    is_correct = (col("product_a") == col("product_b")) == col("same_product")
    counts = labelled_pairs.groupBy("same_product").agg(
        count("*").alias("pairs"), count_if(is_correct).alias("agreed")
    )
    true_positives = col("agreed")
    false_negatives = col("pairs") - col("agreed")
    false_positives = (
        F.sum(false_negatives).over(Window.partitionBy()) - false_negatives
    )
    return counts.withColumns(
        {
            "precision": try_divide(true_positives, true_positives + false_positives),
            "recall": true_positives / col("pairs"),
        }
    )
