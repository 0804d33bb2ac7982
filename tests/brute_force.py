"""Slow, pure Python reference implementations for checking results that SQL cannot express."""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

from tests.support import read_table_rows


def parse_number(text: str) -> float | None:
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip()
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def price(text: str | None) -> float | None:
    return parse_number((text or "").replace(".", "").replace(",", "."))


def sales(text: str | None) -> int:
    digits = re.search("[0-9]+", text or "")
    if not digits:
        return 0
    return min(
        int(digits[0]) * (1000 if re.search("mil|k", text.lower()) else 1), 2**63 - 1
    )


def item(url: str | None) -> str:
    return re.split("[?#]", url or "")[0]


def find_matching_terms(title: str | None, terms: Iterable[str]) -> set[str]:
    return {
        term
        for term in terms
        if re.search(rf"\b{re.escape(term)}\b", (title or "").lower())
    }


@cache
def _load_brand_keywords(data_dir: str) -> list[dict]:
    return sorted(
        read_table_rows(data_dir, "brand_keywords"), key=lambda row: row["priority"]
    )


def detect_brand(text: str | None, data_dir: str) -> str | None:
    lowered = (text or "").lower()
    return next(
        (
            row["brand"]
            for row in _load_brand_keywords(data_dir)
            if row["keyword"] in lowered
        ),
        None,
    )


def brand(card: dict, data_dir: str) -> str | None:
    return detect_brand(
        card["name"] if card["brand"] is None else card["brand"], data_dir
    )


def clean_listings(ordered_cards: Iterable[dict], data_dir: str) -> list[tuple]:
    """Return the expected rows of the clean table, excluding the load timestamp."""
    terms = [row["term"] for row in read_table_rows(data_dir, "noise_terms")]
    offers = {}
    for card in ordered_cards:
        name = card["name"]
        brand_name = brand(card, data_dir)
        old_price = price(card["old_money"])
        new_price = price(card["new_money"])
        new_price = old_price if new_price is None else new_price
        if (
            None in (name, brand_name, new_price)
            or not 1000 <= new_price <= 10000
            or find_matching_terms(name, terms)
        ):
            continue
        old_price = max(old_price or 0, new_price)
        rating = parse_number(
            (card["reviews_rating_number"] or "").replace(",", ".").replace("ou", "")
        )
        seller = card["seller"]
        sales_bucket = card["sales_bucket"]
        row = (
            name,
            brand_name,
            seller,
            rating or 0.0,
            sales_bucket,
            old_price,
            new_price,
        )
        offers[brand_name, name, old_price, new_price, seller, sales_bucket] = (
            *row,
            card["url"],
            card["source_file"],
        )
    return list(offers.values())


@dataclass
class Node:
    """An HTML element with its child elements and text nodes."""

    tag: str = ""
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def matches(self, selector: str) -> bool:
        """Check the element against ``tag.class:not(.class)``; the tag and ``:not`` are optional."""
        parts = re.fullmatch(r"(\w*)\.([\w-]+)(?::not\(\.([\w-]+)\))?", selector)
        classes = (self.attributes.get("class") or "").split()
        return (
            parts[1] in ("", self.tag)
            and parts[2] in classes
            and parts[3] not in classes
        )

    def walk(self, ancestors: tuple = ()) -> Iterator[tuple["Node | str", tuple]]:
        """Yield each descendant with its ancestors, in document order."""
        for child in self.children:
            yield child, (*ancestors, self)
            if isinstance(child, Node):
                yield from child.walk((*ancestors, self))

    def find(self, selector: str) -> list["Node"]:
        elements = [node for node, _ in self.walk() if isinstance(node, Node)]
        return [element for element in elements if element.matches(selector)]

    def texts(self, selector: str) -> list[str]:
        """Return the direct text nodes of elements matching "target" or "ancestor target"."""
        *ancestor_selectors, target_selector = selector.split()
        return [
            node
            for node, (*ancestors, parent) in self.walk()
            if isinstance(node, str)
            and parent.matches(target_selector)
            and all(
                any(ancestor.matches(step) for ancestor in ancestors)
                for step in ancestor_selectors
            )
        ]


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open = [Node()]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(reversed(attrs)))
        self.open[-1].children.append(node)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.open.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.open) if node.tag == tag]
        if depths:
            del self.open[depths[-1] :]

    def handle_comment(self, data):
        self.open[-1].children.append(Node())

    def handle_data(self, data):
        siblings = self.open[-1].children
        if siblings and isinstance(siblings[-1], str):
            data = siblings.pop() + data
        siblings.append(data)


def parse_html(html: str | None) -> Node:
    """Parse HTML into an element tree, discarding a truncated tag at the end of the page."""
    builder = _TreeBuilder()
    builder.feed(re.sub(r"</?[a-zA-Z][^>]*\Z", "", html or ""))
    builder.close()
    return builder.open[0]


_PRICE_FRACTION_SELECTOR = ".andes-money-amount__fraction"
_TEXT_SELECTORS = {
    "name": [
        "h2.poly-component__title",
        "a.poly-component__title",
        "h2.ui-search-item__title",
    ],
    "brand": [".poly-component__brand", "span.ui-search-item__brand-discoverability"],
    "seller": ["span.poly-component__seller"],
    "old_money": [f".andes-money-amount--previous {_PRICE_FRACTION_SELECTOR}"],
    "new_money": [
        f".andes-money-amount--current {_PRICE_FRACTION_SELECTOR}",
        f".poly-price__current {_PRICE_FRACTION_SELECTOR}",
        f".andes-money-amount:not(.andes-money-amount--previous) {_PRICE_FRACTION_SELECTOR}",
    ],
}


def _parse_card(node: Node) -> dict:
    def extract_hrefs(selector: str) -> list[str]:
        links = node.find(selector)
        return [
            link.attributes["href"] or "" for link in links if "href" in link.attributes
        ]

    labels = node.texts("span.poly-phrase-label")
    candidates = {
        name: list(map(node.texts, selectors))
        for name, selectors in _TEXT_SELECTORS.items()
    }
    title_link = list(filter(None, extract_hrefs("a.poly-component__title")[:1]))
    candidates["url"] = [title_link, extract_hrefs("a.ui-search-link")]
    candidates["reviews_rating_number"], candidates["sales_bucket"] = [labels], [
        labels[::-1]
    ]
    card = {}
    for name, selector_results in candidates.items():
        matches = [
            (position, values[0])
            for position, values in enumerate(selector_results, start=1)
            if values
        ]
        card[f"{name}_selector"], card[name] = matches[0] if matches else (0, None)
    return card


def parse_page(html: str | None) -> dict:
    """Parse a result page into its ``cards`` and a ``has_next`` pagination flag."""
    tree = parse_html(html)
    next_button_selector = (
        "li.andes-pagination__button--next:not(.andes-pagination__button--disabled)"
    )
    cards = [_parse_card(node) for node in tree.find("div.ui-search-result__wrapper")]
    return {"cards": cards, "has_next": bool(tree.find(next_button_selector))}


@cache
def pages(data_dir: str) -> list[dict]:
    """Return the stored pages, deduplicated and sorted by ID, with their ``parse_page`` results."""
    pages_by_id = {
        page["page_id"]: page for page in read_table_rows(data_dir, "result_pages")
    }
    return [page | parse_page(page["html"]) for _, page in sorted(pages_by_id.items())]


def compute_crawl_stats(data_dir: str) -> list[tuple]:
    """Return each crawl's page (all, empty) and card (all, titled, priced) counts and last fetch."""
    crawl_stats = []
    for crawl in {page["crawled_at"] for page in pages(data_dir)}:
        crawl_pages = [page for page in pages(data_dir) if page["crawled_at"] == crawl]
        cards = [card for page in crawl_pages for card in page["cards"]]
        non_null_counts = [
            sum(card[name] is not None for card in cards)
            for name in ("name", "new_money")
        ]
        empty_page_count = sum(not page["cards"] for page in crawl_pages)
        last_fetched = max(page["fetched_at"] for page in crawl_pages)
        crawl_stats.append(
            (
                crawl,
                len(crawl_pages),
                empty_page_count,
                len(cards),
                *non_null_counts,
                last_fetched,
            )
        )
    return crawl_stats
