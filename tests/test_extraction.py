"""Tests for card extraction from stored pages, checked against a tree-based reference parser.

All HTML is synthetic.
"""

import json
import tracemalloc
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pytest

from shelfscope.functions import markup
from shelfscope.operators.extraction import extract_cards, scan_next_buttons, scan_pages
from shelfscope.plans import crawl
from shelfscope.queries import RUN_TIME, pages
from shelfscope.schemas import CARD_FIELDS, RESULT_PAGE_SCHEMA
from tests import brute_force
from tests.awkward_tables import file_of, render_card
from tests.support import assert_rows_equal, create_df

CRAWLED_AT = datetime(2025, 3, 9, 2, 30)
CARD_TAG = '<div class="ui-search-result__wrapper">'
TITLE_TAG = '<h2 class="poly-component__title">'
LABEL_TAG = '<span class="poly-phrase-label">'


def _build_price_html(css_class: str, value: str) -> str:
    return f'<b class="{css_class}"><i class="andes-money-amount__fraction">{value}</i>,90</b>'


OLD_PRICE_HTML = _build_price_html(
    "andes-money-amount andes-money-amount--previous", "9"
)

# Each case is (HTML, field to check, expected value for each card).
CASES = [
    (f"{CARD_TAG}</div>", "name", [None]),
    (f"{CARD_TAG}{TITLE_TAG} a &amp; b&#233; </h2></div>", "name", [" a & bé "]),
    (f"{CARD_TAG}{TITLE_TAG}&#{'9' * 5000};", "name", [f"&#{'9' * 5000};"]),
    (f"{CARD_TAG}{TITLE_TAG}<b>new</b>a<br>b</h2></div>", "name", ["a"]),
    (f"{CARD_TAG}{TITLE_TAG}a < b</h2></div>", "name", ["a < b"]),
    (
        f'{CARD_TAG}<a class="poly-component__title">a</a>{TITLE_TAG} </h2></div>',
        "name",
        [" "],
    ),
    (
        f'{CARD_TAG}{TITLE_TAG}</h2><h2 class="x ui-search-item__title">c</h2></div>',
        "name",
        ["c"],
    ),
    (f'{CARD_TAG}<h2 class="poly-component__title-box">a</h2></div>', "name", [None]),
    (
        f"{CARD_TAG}<H2 title='a>b' CLASS=poly-component__title>a</H2></DIV>{TITLE_TAG}b",
        "name",
        ["a"],
    ),
    (f"<li>{CARD_TAG}<p></li><li>{CARD_TAG}{TITLE_TAG}b</li>", "name", [None, "b"]),
    (f"{CARD_TAG}{CARD_TAG}{TITLE_TAG}b", "name", ["b", "b"]),
    (f"{CARD_TAG}</span>{TITLE_TAG}cut<spa", "name", ["cut"]),
    (f"<!-- {CARD_TAG} --><script>'{CARD_TAG}'</script>", "name", []),
    (None, "name", []),
    (f"{CARD_TAG}{LABEL_TAG}4.5</span></div>", "sales_bucket", ["4.5"]),
    (
        f"{CARD_TAG}{LABEL_TAG}1</span>{LABEL_TAG}2</span>{LABEL_TAG}3</span>",
        "reviews_rating_number",
        ["1"],
    ),
    (
        f"{CARD_TAG}{LABEL_TAG}1</span>{LABEL_TAG}2<b>x</b>3</span>",
        "sales_bucket",
        ["3"],
    ),
    (f"{CARD_TAG}{OLD_PRICE_HTML}", "old_money", ["9"]),
    (f"{CARD_TAG}{OLD_PRICE_HTML}", "new_money", [None]),
    (
        f"{CARD_TAG}{OLD_PRICE_HTML}{_build_price_html('andes-money-amount', '3')}",
        "new_money",
        ["3"],
    ),
    (
        f"{CARD_TAG}{_build_price_html('andes-money-amount', '3')}{_build_price_html('poly-price__current', '2')}",
        "new_money",
        ["2"],
    ),
    (
        f'<p class="poly-price__current">{CARD_TAG}{_build_price_html("other", "1")}',
        "new_money",
        [None],
    ),
    (
        f'{CARD_TAG}<a class="ui-search-link" href="/a?x=1&amp;y&copy=2">',
        "url",
        ["/a?x=1&y&copy=2"],
    ),
    (
        f'{CARD_TAG}<a class="poly-component__title" href=""></a><a class="ui-search-link" href=b>',
        "url",
        ["b"],
    ),
]


def create_pages_df(spark, html_pages, crawled_at=CRAWLED_AT):
    rows = [
        (page_id, crawled_at, crawled_at, "/s/", html)
        for page_id, html in enumerate(html_pages)
    ]
    return create_df(spark, RESULT_PAGE_SCHEMA, rows)


@pytest.fixture(scope="module")
def case_cards(spark):
    pages_df = create_pages_df(spark, [html for html, _, _ in CASES])
    return extract_cards(pages_df).orderBy("card_pos").collect()


@pytest.mark.parametrize("page_id", range(len(CASES)))
def test_extracts_fields_from_valid_and_malformed_html(case_cards, page_id):
    html, field, expected = CASES[page_id]
    assert [
        card[field] for card in case_cards if card.page_id == page_id
    ] == expected, html


def test_handles_html_truncated_at_any_offset(spark):
    card_html = render_card({field: f"{field} & more" for field in CARD_FIELDS})
    full_html = f"<ol><li>{card_html}</li><li>{card_html}</li></ol>"
    html_pages = [full_html[:length] for length in range(len(full_html) + 1)]
    expected = [
        (page_id, *(card[field] for field in CARD_FIELDS))
        for page_id, html in enumerate(html_pages)
        for card in brute_force.parse_page(html)["cards"]
    ]
    assert_rows_equal(
        extract_cards(create_pages_df(spark, html_pages)).select(
            "page_id", *CARD_FIELDS
        ),
        expected,
    )


def _read_expected_cards(data_dir):
    """Return all reference-parsed cards with their source pages, in load order."""
    cards = [
        card
        | {
            "page": page,
            "card_pos": position,
            "source_file": file_of(page["crawled_at"]),
        }
        for page in brute_force.pages(data_dir)
        for position, card in enumerate(page["cards"], start=1)
    ]
    assert cards
    return sorted(cards, key=lambda card: card["source_file"])


def test_feed_contains_each_card_exactly_once(spark, data_dir):
    columns = ("card_pos", "source_file", *CARD_FIELDS)
    expected = [
        (card["page"]["page_id"], *map(card.get, columns))
        for card in _read_expected_cards(data_dir)
    ]
    assert_rows_equal(pages.extract_crawl_feed(spark, data_dir), expected)


def test_loads_pages_into_clean_table(spark, data_dir):
    expected = [
        (*row, RUN_TIME)
        for row in brute_force.clean_listings(_read_expected_cards(data_dir), data_dir)
    ]
    assert expected
    assert_rows_equal(pages.crawl_to_table(spark, data_dir), expected)


def test_selector_coverage(spark, data_dir):
    cards = _read_expected_cards(data_dir)
    cards_per_crawl = Counter(card["page"]["crawled_at"] for card in cards)
    selector_counts = Counter(
        (card["page"]["crawled_at"], field, card[f"{field}_selector"])
        for card in cards
        for field in ("name", "brand", "new_money", "url")
    )
    expected = [
        (*key, count, count / cards_per_crawl[key[0]])
        for key, count in selector_counts.items()
    ]
    assert_rows_equal(pages.selector_coverage(spark, data_dir), expected)


def test_first_page_share(spark, data_dir):
    card_counts = Counter()
    first_page_counts = Counter()
    for card in _read_expected_cards(data_dir):
        day = card["page"]["crawled_at"].date()
        week = day - timedelta(days=day.weekday())
        for key in (
            (week, brute_force.brand(card, data_dir) or "Unknown"),
            (week, None),
        ):
            card_counts[key] += 1
            first_page_counts[key] += "_Desde_" not in card["page"]["url"]
    expected = []
    for (week, brand), count in card_counts.items():
        if brand is not None:
            first_page_count = first_page_counts[week, brand]
            first_page_total = first_page_counts[week, None]
            shares = count / card_counts[week, None], (
                first_page_count / first_page_total if first_page_total else None
            )
            expected.append((week, brand, count, first_page_count, *shares))
    assert_rows_equal(pages.first_page_share(spark, data_dir), expected)


@pytest.mark.parametrize("scan", [scan_pages, scan_next_buttons])
def test_page_scan_uses_bounded_memory_per_task(spark, monkeypatch, scan):
    class MemoryProbe:
        def cards(self, html):
            if html.startswith("first"):
                tracemalloc.start()
            allocated_bytes = (
                pa.total_allocated_bytes() + tracemalloc.get_traced_memory()[0]
            )
            if html.startswith("last"):
                tracemalloc.stop()
            assert allocated_bytes < 10_000_000

    monkeypatch.setattr(markup, "CardScanner", MemoryProbe)
    monkeypatch.setattr(markup, "has_next_button", MemoryProbe().cards)
    num_tasks = spark.sparkContext.defaultParallelism
    # Each task reads 10,000 tiny pages, and then 30 MB of large ones.
    pages_df = spark.range(0, 13_000 * num_tasks, 1, num_tasks).selectExpr(
        "id AS page_id",
        """CASE id % 13000 WHEN 0 THEN 'first' WHEN 12999 THEN 'last'
           ELSE repeat('x', if(id % 13000 < 10000, 1, 10000)) END AS html""",
    )

    assert len(scan(pages_df).toArrow()) == 13_000 * num_tasks


def test_rerun_overwrites_only_its_own_partitions(spark, tmp_path):
    next_day = CRAWLED_AT + timedelta(days=1)
    for name, crawled_at in [
        ("first", CRAWLED_AT),
        ("other", next_day),
        ("Ação", CRAWLED_AT),
    ]:
        pages_df = create_pages_df(spark, [render_card({"name": name})], crawled_at)
        crawl.extract_feed(pages_df, str(tmp_path))

    assert_rows_equal(
        crawl.read_cards(spark, str(tmp_path)).select("source_file", "name"),
        [(file_of(CRAWLED_AT), "Ação"), (file_of(next_day), "other")],
    )
    (part_file,) = tmp_path.glob(f"*{file_of(CRAWLED_AT)}/part-*")
    record = json.loads(part_file.read_text(encoding="utf-8"))
    assert record == dict.fromkeys(CARD_FIELDS) | {
        "page_id": 0,
        "card_pos": 1,
        "name": "Ação",
    }
