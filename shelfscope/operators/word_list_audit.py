"""Audit the accuracy and coverage of the brand keywords and noise terms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    posexplode,
    size,
    trim,
    when,
)

from shelfscope.functions.words import (
    brand_of,
    brand_text,
    distinct_terms,
    has_term,
    terms_in,
    extract_words,
)
from shelfscope.operators.cleaning import rejection_reason, with_offer_key
from shelfscope.rules import BrandDictionary, CleaningRules
from shelfscope.scaling.rows import with_columns_once
from shelfscope.sources.constants import create_literal_df


def _sum_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("rows")))


def _explode_term_matches(titles: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Explode to one row per matching term, keeping all matches in the ``terms`` column."""
    with_matches = with_columns_once(titles, {"terms": terms_in(col("name"), terms)})
    return with_matches.withColumn("term", explode("terms"))


def noise_term_impact(
    raw: DataFrame, labels: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Count the rows and titles each noise term removes, and the labelled titles it matches.

    ``rows_only`` counts rows that no other term matches. A high ``labelled_laptops`` indicates
    false positives: the term drops real laptops. Each distinct raw title is searched once.
    """
    title_counts = raw.groupBy("name").agg(count("*").alias("rows"))
    removed_counts = (
        _explode_term_matches(title_counts, terms)
        .groupBy("term")
        .agg(
            F.sum("rows").alias("rows_hit"),
            count("*").alias("titles_hit"),
            _sum_rows_where(size("terms") == 1).alias("rows_only"),
        )
    )
    label_counts = (
        _explode_term_matches(labels, terms)
        .groupBy("term")
        .agg(
            count_if(col("is_laptop")).alias("labelled_laptops"),
            count_if(~col("is_laptop")).alias("labelled_others"),
        )
    )
    term_rows = [(term,) for term in distinct_terms(terms)]
    all_terms = create_literal_df(raw.sparkSession, "term string", term_rows)
    return (
        all_terms.join(removed_counts, "term", "left")
        .join(label_counts, "term", "left")
        .fillna(0)
    )


def brand_keyword_audit(
    raw: DataFrame, entries: Sequence[tuple[int, str, str]]
) -> DataFrame:
    """Compute title match statistics for each (priority, keyword, brand) entry.

    ``rows_won`` counts rows where the entry is the first match by priority, and ``rows_shadowed``
    those where an earlier match maps to another brand. ``rows_contradicted`` counts first matches
    where the card's brand field resolves to another brand.
    """
    entries = sorted(entries)
    dictionary = [(keyword, brand) for _, keyword, brand in entries]
    title = lower("name")
    match_exprs = [
        when(title.contains(keyword), priority) for priority, keyword, _ in entries
    ]
    title_matches = with_columns_once(
        raw.groupBy("name", "brand").agg(count("*").alias("rows")),
        {
            "matches": array_compact(array(*match_exprs).cast("array<bigint>")),
            "title_brand": brand_of(col("name"), dictionary),
            "printed_brand": brand_of(col("brand"), dictionary),
        },
    )
    match_counts = (
        title_matches.select("*", posexplode("matches").alias("place", "priority"))
        .groupBy(
            "priority", (col("place") == 0).alias("won"), "title_brand", "printed_brand"
        )
        .agg(F.sum("rows").alias("rows"))
    )
    is_first_match = col("won")
    brand = col("brand")
    return (
        create_literal_df(
            raw.sparkSession, "priority bigint, keyword string, brand string", entries
        )
        .join(match_counts, "priority", "left")
        .groupBy("priority", "keyword", "brand")
        .agg(
            F.sum("rows").alias("rows_matched"),
            _sum_rows_where(is_first_match).alias("rows_won"),
            _sum_rows_where(col("title_brand") != brand).alias("rows_shadowed"),
            _sum_rows_where(is_first_match & (col("printed_brand") != brand)).alias(
                "rows_contradicted"
            ),
        )
        .fillna(0)
    )


def infer_missing_brands(
    raw: DataFrame, keywords: BrandDictionary, aliases: BrandDictionary
) -> DataFrame:
    """Infer the brand from the title for rows that cleaning would drop as unbranded.

    ``method`` is "title" if the title matches a current keyword, "alias" if it matches a product
    line alias, and "none" otherwise.
    """
    resolved = with_columns_once(raw, {"resolved": brand_of(brand_text(), keywords)})
    candidates = resolved.filter(col("resolved").isNull()).select(
        "line_id",
        brand_of(col("name"), keywords).alias("by_title"),
        brand_of(col("name"), aliases).alias("by_alias"),
    )
    method = (
        when(col("by_title").isNotNull(), "title")
        .when(col("by_alias").isNotNull(), "alias")
        .otherwise("none")
    )
    inferred_brand = coalesce("by_title", "by_alias")
    return candidates.select(
        "line_id", inferred_brand.alias("recovered_brand"), method.alias("method")
    )


def find_unknown_brands(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Find brand values missing from the dictionary and count rows rejected only for that reason.

    A value used by many sellers whose titles also match no known brand indicates a missing
    keyword. If the titles do match one (``rows_with_known_title``), the value is a placeholder
    masking the real brand.
    """
    with_brand_text = raw.filter(col("brand").isNotNull()).withColumn(
        "text", lower(trim("brand"))
    )
    unbranded = with_offer_key(with_brand_text, rules).filter(col("brand").isNull())
    rejected = unbranded.filter(rejection_reason(rules) == "unknown_brand")
    return rejected.groupBy(col("text").alias("printed_brand")).agg(
        count("*").alias("rows_lost"),
        count_distinct("seller").alias("sellers"),
        count(brand_of(col("name"), rules.brand_keywords)).alias(
            "rows_with_known_title"
        ),
    )


def suggest_noise_terms(
    raw: DataFrame,
    labels: DataFrame,
    terms: Sequence[str],
    accessories_per_laptop: int = 4,
) -> DataFrame:
    """Suggest words that match labelled accessories missed by the current noise terms.

    A word must match at least ``accessories_per_laptop * (labelled_laptops + 1)`` such
    accessories. The add-one smoothing keeps rare words from qualifying by chance. ``rows_hit``
    counts the additional raw rows that the word would remove.
    """
    title_counts = (
        labels.select("name", "is_laptop", lit(False).alias("is_raw"))
        .unionByName(
            raw.select("name", lit(True).alias("is_raw")), allowMissingColumns=True
        )
        .groupBy("name")
        .agg(
            count_if(~col("is_laptop")).alias("labelled_others"),
            count_if("is_laptop").alias("labelled_laptops"),
            count_if("is_raw").alias("rows_hit"),
        )
    )
    title = col("name")
    candidate_words = when(
        ~has_term(title, terms), array_distinct(extract_words(title))
    )
    min_accessory_matches = accessories_per_laptop * (col("labelled_laptops") + 1)
    return (
        title_counts.withColumn("word", explode(candidate_words))
        .groupBy("word")
        .agg(
            *(
                F.sum(count_col).alias(count_col)
                for count_col in title_counts.drop("name").columns
            )
        )
        .filter(col("labelled_others") >= min_accessory_matches)
    )
