"""Audit reports showing how and why cleaning changes or rejects each raw row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from shelfscope.functions.numbers import parse_rating, sales_estimate
from shelfscope.functions.words import brand_text, first_match, has_term, terms_in
from shelfscope.operators.cleaning import (
    ARRIVAL_ORDER,
    conform_schema,
    rejection_reason,
    with_offer_key,
)
from shelfscope.rules import BrandDictionary, CleaningRules
from shelfscope.scaling.groups import (
    keep_latest_per_key,
    find_hot_keys_from_counts,
    lookup,
)
from shelfscope.scaling.rows import with_columns_once
from shelfscope.schemas import CARD_FIELDS, OFFER_KEY
from shelfscope.sources.scratch import checkpoint_eagerly

# Filter stages in pipeline order, mapped to their rejection reasons.
_FILTER_STAGES = {
    "noise": ("no_title", "accessory"),
    "price": ("no_price", "price_low", "price_high"),
    "brand": ("unknown_brand",),
}


def explain_brands(raw: DataFrame, dictionary: BrandDictionary) -> DataFrame:
    """Return each row's canonical brand, the matching keyword and the field that was searched."""
    indexed_keywords = [
        (keyword, index) for index, (keyword, _) in enumerate(dictionary)
    ]
    source_field = when(col("brand").isNotNull(), "brand").when(
        col("name").isNotNull(), "name"
    )
    matched = raw.select(
        "line_id",
        source_field.alias("brand_source"),
        first_match(brand_text(), indexed_keywords, "int").alias("entry"),
    )
    keywords = lit([keyword for keyword, _ in dictionary]).cast("array<string>")
    brands = lit([brand for _, brand in dictionary]).cast("array<string>")
    return matched.select(
        "line_id",
        "brand_source",
        get(keywords, "entry").alias("keyword"),
        get(brands, "entry").alias("brand"),
    )


def audit_label_parsing(raw: DataFrame) -> DataFrame:
    """Return each card's parsed rating and sales estimate.

    ``single_label`` flags cards whose only label populated both fields, meaning one of the two
    values was parsed from the wrong text.
    """
    rating_label = col("reviews_rating_number")
    sales_label = col("sales_bucket")
    return raw.withColumn("parsed", parse_rating(rating_label)).select(
        "line_id",
        coalesce("parsed", lit(0.0)).alias("rating"),
        col("parsed").isNotNull().alias("rating_parsed"),
        sales_estimate(sales_label).alias("sales_estimate"),
        coalesce(rating_label == sales_label, lit(False)).alias("single_label"),
    )


def audit_accessory_filter(raw: DataFrame, noise_terms: Sequence[str]) -> DataFrame:
    """Count distinct noise terms in each title and flag rows that pass the accessory filter."""
    match_counts = raw.withColumn("terms_hit", size(terms_in(col("name"), noise_terms)))
    passes_filter = col("name").isNotNull() & (col("terms_hit") == 0)
    return match_counts.select("line_id", "terms_hit", passes_filter.alias("is_kept"))


def deduplicate_raw_offers(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return each offer's latest record, first file and row count (``copies``), unfiltered."""
    records = with_offer_key(raw, rules).select(
        "line_id", *OFFER_KEY, "url", "source_file"
    )
    return keep_latest_per_key(
        records,
        OFFER_KEY,
        ARRIVAL_ORDER,
        first_file=F.min("source_file"),
        copies=count("*"),
    )


def compute_cleaning_funnel(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Count the rows remaining and removed at each of the five cleaning stages in a single pass."""
    offers = (
        with_offer_key(raw, rules).groupBy(*OFFER_KEY).agg(count("*").alias("copies"))
    )
    totals = offers.select("copies", rejection_reason(rules).alias("reason")).agg(
        coalesce(F.sum("copies"), lit(0)).alias("rows"),
        coalesce(F.sum(col("copies") - 1), lit(0)).alias("dedup"),
        *(
            count_if(col("reason").isin(*reasons)).alias(stage)
            for stage, reasons in _FILTER_STAGES.items()
        ),
    )
    stages, remaining = [], col("rows")
    for stage_number, stage in enumerate(("input", "dedup", *_FILTER_STAGES), start=1):
        removed = lit(0).cast("bigint") if stage == "input" else col(stage)
        remaining = remaining - removed
        stages.append(
            struct(lit(stage_number), lit(stage), remaining, removed.alias("removed"))
        )
    funnel = totals.select(inline(array(*stages)))
    return funnel.toDF("stage_no", "stage", "rows_left", "rows_removed")


def count_remaining_rows_per_file(validated_offers: DataFrame) -> DataFrame:
    """Count the ``validate_offers`` rows remaining after each stage, per source file.

    Each offer is attributed to the file containing its latest record.
    """
    counts = [count("*").alias("after_dedup")]
    cumulative_reasons = []
    for stage, reasons in _FILTER_STAGES.items():
        cumulative_reasons += reasons
        remaining = count("*") - count_if(col("reason").isin(cumulative_reasons))
        counts.append(remaining.alias(f"after_{stage}"))
    return validated_offers.groupBy("source_file").agg(*counts)


def get_rejected_rows(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return every row that cleaning drops, with its raw fields and rejection ``reason``.

    For duplicates, ``superseded_by`` references the offer's latest row, even if it is also rejected.
    """
    overwritten_cols = ("brand", "old_money", "new_money")
    keyed = with_offer_key(
        conform_schema(raw).withColumn("raw", struct(*overwritten_cols)), rules
    )
    # Prefix the join key with a hash so the join's sort rarely has to compare strings.
    keyed = keyed.withColumn("hash", xxhash64(*OFFER_KEY))
    join_keys = ["hash", *OFFER_KEY]
    records = keyed.select(*join_keys, *ARRIVAL_ORDER)
    offers = keep_latest_per_key(records, join_keys, ARRIVAL_ORDER, copies=count("*"))
    duplicated_offers = checkpoint_eagerly(offers.filter(col("copies") > 1))
    latest_lines = duplicated_offers.select(
        *join_keys, col("line_id").alias("last_line")
    )

    is_superseded = col("last_line") != col("line_id")
    validated = with_columns_once(
        lookup(
            keyed,
            latest_lines,
            join_keys,
            "left",
            hot=find_hot_keys_from_counts(duplicated_offers, join_keys, "copies"),
        ),
        {"reason": when(is_superseded, "duplicate").otherwise(rejection_reason(rules))},
    )
    return validated.filter(col("reason").isNotNull()).select(
        "line_id",
        "source_file",
        "reason",
        when(is_superseded, col("last_line")).alias("superseded_by"),
        *(
            f"raw.{field}" if field in overwritten_cols else field
            for field in CARD_FIELDS
        ),
    )


def count_rule_violations(listings: DataFrame, rules: CleaningRules) -> DataFrame:
    """Count stored listings that violate each rule, per load. A listing may violate several.

    The store enforces no constraints, so rows from older rules or other writers can reach the
    dashboard. When an offer is duplicated within a load, all but one row count as violations.
    """
    price, old_price, rating = map(
        col, ("new_money", "old_money", "reviews_rating_number")
    )
    expectations = {
        "laptop_title": ~has_term(col("name"), rules.noise_terms),
        "canonical_brand": col("brand").isin(rules.canonical_brands),
        "plausible_price": price.between(rules.price_min, rules.price_max),
        "old_price_not_lower": old_price >= price,
        "old_price_no_instalment": (old_price >= rules.old_price_floor)
        | (old_price == price),
        "rating_in_range": rating.between(0, 5),
    }
    offer_counts = listings.groupBy("_datetime", *OFFER_KEY).agg(
        count("*").alias("listings"),
        (count("*") - 1).alias("offer_stored_once"),
        *(
            (count("*") - count_if(condition)).alias(rule)
            for rule, condition in expectations.items()
        ),
    )
    count_cols = offer_counts.drop("_datetime", *OFFER_KEY).columns
    load_counts = offer_counts.groupBy("_datetime").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return load_counts.unpivot(["_datetime", "listings"], None, "rule", "breaches")
