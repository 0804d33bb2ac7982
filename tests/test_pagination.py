"""Tests for the pagination queries against a reference that follows links one page at a time."""

import re
from collections import defaultdict

from shelfscope.queries import pages
from tests import brute_force
from tests.support import assert_rows_equal


def _get_expected_link(page: dict) -> tuple[str, int, str | None]:
    base_url, _, suffix = page["url"].partition("_Desde_")
    offset_digits = re.match("[0-9]*", suffix)[0]
    page_number = (
        1 + (int(offset_digits) - 1) // 50 if 1 <= len(offset_digits) <= 9 else 1
    )
    next_url = f"{base_url}_Desde_{50 * page_number + 1}_NoIndex_True"
    return base_url, page_number, next_url if page["has_next"] else None


def test_next_page_urls(spark, data_dir):
    fetched_pages = brute_force.pages(data_dir)
    stored_keys = {(page["crawled_at"], page["url"]) for page in fetched_pages}
    expected = []
    for page in fetched_pages:
        base_url, page_number, next_url = _get_expected_link(page)
        is_stored = next_url and (page["crawled_at"], next_url) in stored_keys
        expected.append(
            (
                page["page_id"],
                base_url,
                page_number,
                page["has_next"],
                next_url,
                is_stored,
            )
        )

    assert {row[-1] for row in expected} == {True, False, None}
    assert_rows_equal(pages.next_page_urls(spark, data_dir), expected)


def test_follow_pagination(spark, data_dir):
    links_by_search = defaultdict(dict)
    for page in sorted(
        brute_force.pages(data_dir), key=lambda page: page["fetched_at"]
    ):
        base_url, _, next_url = _get_expected_link(page)
        links_by_search[page["crawled_at"], base_url][page["url"]] = next_url
    expected = []
    for (crawled_at, base_url), next_urls in links_by_search.items():
        visited, url = [], base_url
        while url in next_urls:
            visited.append(url)
            url = next_urls[url]
        outcome = "no_start" if not visited else "broken" if url else "ended"
        last_url = visited[-1] if visited else None
        expected.append(
            (crawled_at, base_url, len(next_urls), len(visited), last_url, outcome)
        )

    assert {"broken", "ended"} <= {row[-1] for row in expected}
    assert_rows_equal(pages.follow_pagination(spark, data_dir), expected)
