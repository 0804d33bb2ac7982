"""Extract raw product cards from stored search-result pages."""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_if,
    lit,
    nullif,
    posexplode,
    try_divide,
    udtf,
)

from shelfscope.functions import markup
from shelfscope.functions.links import is_first_page
from shelfscope.functions.times import week_of
from shelfscope.functions.words import brand_of, brand_or_unknown, brand_text
from shelfscope.rules import BrandDictionary
from shelfscope.scaling.rows import ensure_min_parallelism
from shelfscope.schemas import CARD_FIELDS

# Pickle the parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

_SELECTOR_INDEXES = {
    field: [
        index
        for index, selector in enumerate(markup.SELECTORS)
        if selector.field == field
    ]
    for field in CARD_FIELDS
}
_FIELDS_WITH_FALLBACKS = [
    field for field, indexes in _SELECTOR_INDEXES.items() if len(indexes) > 1
]


def _parse_html_pages(
    pages: DataFrame, udtf_class: type, output_schema: str
) -> DataFrame:
    """Replace ``html`` with the output of ``udtf_class``, as declared by ``output_schema``.

    Arrow is disabled so that Python workers receive 100 pages per batch. Arrow batches hold
    thousands of rows and can only be reduced through a session-wide setting.
    """
    parse_udtf = udtf(
        udtf_class, returnType=output_schema, useArrow=False
    ).asDeterministic()
    parsed = parse_udtf(col("page_id").outer(), col("html").outer())
    return ensure_min_parallelism(pages).lateralJoin(parsed).drop("html")


def scan_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with per-card selector matches in ``cards``, for batch or streaming input.

    Pages are parsed where they are read, because the parsed output is much cheaper to shuffle
    than raw HTML. Pages are deduplicated within each task; duplicates across tasks remain.
    """
    return _parse_html_pages(pages, markup.CardReader, "cards array<array<string>>")


def scan_next_buttons(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with a ``has_next`` flag. This is much faster than parsing the cards."""
    return _parse_html_pages(pages, markup.NextButtonReader, "has_next boolean")


def _get_field_candidates(field: str) -> list[Column]:
    """Return a field's selector matches by priority. Empty matches fall back to later selectors."""
    *preferred, fallback = (
        col("findings")[index] for index in _SELECTOR_INDEXES[field]
    )
    return [*(nullif(candidate, lit("")) for candidate in preferred), fallback]


def _matched_selector_index(field: str) -> Column:
    match_flags = array(
        *(candidate.isNotNull() for candidate in _get_field_candidates(field))
    )
    return array_position(match_flags, True).cast("int")


def explode_cards(parsed_pages: DataFrame) -> DataFrame:
    """Explode pages to one row per card, recording the selector used for fields with fallbacks."""
    cards = parsed_pages.select("*", posexplode("cards").alias("index", "findings"))
    return cards.select(
        "page_id",
        (col("index") + 1).alias("card_pos"),
        "crawled_at",
        is_first_page(col("url")).alias("on_first_page"),
        *(
            coalesce(*_get_field_candidates(field)).alias(field)
            for field in CARD_FIELDS
        ),
        *(
            _matched_selector_index(field).alias(f"{field}_selector")
            for field in _FIELDS_WITH_FALLBACKS
        ),
    )


def parse_distinct_pages(pages: DataFrame) -> DataFrame:
    """Parse pages and deduplicate them by ``page_id`` before their cards are exploded."""
    parsed_pages = scan_pages(pages.select("page_id", "crawled_at", "url", "html"))
    return parsed_pages.dropDuplicates(["page_id"])


def extract_cards(pages: DataFrame) -> DataFrame:
    """Extract the cards of each distinct ``page_id``, including cards with no matched fields."""
    return explode_cards(parse_distinct_pages(pages))


def compute_selector_coverage(cards: DataFrame) -> DataFrame:
    """Compute each selector's share of cards per crawl and field. Selector 0 means no match.

    A shift between selectors indicates that the site's layout is changing.
    """
    selector_cols = [
        col(f"{field}_selector").alias(field) for field in _FIELDS_WITH_FALLBACKS
    ]
    counts = (
        cards.unpivot("crawled_at", selector_cols, "field", "selector_no")
        .groupBy("crawled_at", "field", "selector_no")
        .agg(F.count("*").alias("cards"))
    )
    total_cards = F.sum("cards").over(Window.partitionBy("crawled_at", "field"))
    return counts.withColumn("share", col("cards") / total_cards)


def compute_first_page_share(
    cards: DataFrame, dictionary: BrandDictionary
) -> DataFrame:
    """Compute each brand's weekly share of all cards and of first-page cards."""
    counts = cards.groupBy(
        week_of(col("crawled_at")).alias("week"),
        brand_or_unknown(brand_of(brand_text(), dictionary)).alias("brand"),
    ).agg(
        F.count("*").alias("cards"), count_if("on_first_page").alias("first_page_cards")
    )
    week_window = Window.partitionBy("week")
    shares = {"card_share": "cards", "first_page_share": "first_page_cards"}
    return counts.withColumns(
        {
            share: try_divide(count, F.sum(count).over(week_window))
            for share, count in shares.items()
        }
    )
