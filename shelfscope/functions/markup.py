"""Product card extraction from search-result HTML.

Spark's XPath functions reject real-world HTML, so pages are scanned here in a single pass without
building a DOM. The scanner only reports each selector's match; Spark resolves the fallbacks.
This module imports nothing from the package, so it can be serialized to executors with the task.
"""

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple


class Selector(NamedTuple):
    """A ``tag.css_class`` selector, optionally requiring an ancestor with the class ``under``."""

    field: str
    tag: str | None
    css_class: str
    under: str | None = None
    reads: str = "first text"


# Site-specific CSS classes and selectors. Selectors for the same field are in fallback order.
CARD_CLASS = "ui-search-result__wrapper"
NEXT_CLASS = "andes-pagination__button--next"
DISABLED_CLASS = "andes-pagination__button--disabled"
AMOUNT = "andes-money-amount"
OLD_AMOUNT = "andes-money-amount--previous"
OTHER_AMOUNT = f"{AMOUNT} without {OLD_AMOUNT}"
FRACTION = "andes-money-amount__fraction"
SELECTORS = (
    Selector("name", "h2", "poly-component__title"),
    Selector("name", "a", "poly-component__title"),
    Selector("name", "h2", "ui-search-item__title"),
    Selector("brand", None, "poly-component__brand"),
    Selector("brand", "span", "ui-search-item__brand-discoverability"),
    Selector("seller", "span", "poly-component__seller"),
    Selector("reviews_rating_number", "span", "poly-phrase-label"),
    Selector("sales_bucket", "span", "poly-phrase-label", reads="last text"),
    Selector("old_money", None, FRACTION, under=OLD_AMOUNT),
    Selector("new_money", None, FRACTION, under="andes-money-amount--current"),
    Selector("new_money", None, FRACTION, under="poly-price__current"),
    Selector("new_money", None, FRACTION, under=OTHER_AMOUNT),
    Selector("url", "a", "poly-component__title", reads="href"),
    Selector("url", "a", "ui-search-link", reads="href"),
)

# HTML void elements, which never have content.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Tokens that can follow "<": a comment, script or style; a tag; a truncated tag or a declaration.
_OPAQUE = r"!--.*?(?:-->|\Z)|" + "|".join(
    rf"(?i:{name}(?=[\s/>]).*?(?:</{name}(?=[\s/>])[^>]*>|\Z))"
    for name in ("script", "style")
)
_TAG_REST = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
_DEBRIS = r"/?[a-zA-Z].*|(?!/\Z)[!?/][^>]*>?"
_FLAGS = re.ASCII | re.DOTALL

_TAG = rf"(?:/[a-zA-Z]|(?!(?i:script|style)[\s/>])[a-zA-Z]){_TAG_REST}"
_ANY_TAG = re.compile(rf"<(?:({_TAG})>|{_OPAQUE}|{_DEBRIS})", _FLAGS)
_LIST_ITEM = rf"(?i:li)(?=[\s/]){_TAG_REST}"
_UP_TO_LIST_ITEM = re.compile(
    rf"[^<]*+(?:<(?!{_LIST_ITEM}>)(?:{_TAG}>|{_OPAQUE}|{_DEBRIS}|)[^<]*+)*+"
    rf"(?:<({_LIST_ITEM})>)?",
    _FLAGS,
)
_NAME = re.compile(r"/?([^\s/]+)", _FLAGS)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?|(/\Z)""", _FLAGS
)
_CLASS = re.compile(r"\S+", _FLAGS)
# In an attribute, "&copy=1" is a URL query parameter, not an HTML entity.
_ENTITY = re.compile(r"&(?:#\w+;?|\w+;)")

Card = list[str | None]


def _decode_entities(text: str) -> str:
    """Decode HTML entities, returning the text as is if one exceeds Python's int digit limit."""
    try:
        return unescape(text)
    except ValueError:
        return text


def _parse_tag(raw_tag: str) -> tuple[str, dict[str, str]]:
    """Parse a tag into its name and attributes. Self-closing tags get a "/" attribute."""
    name_match = _NAME.match(raw_tag)
    attributes = {}
    for key, double_quoted, single_quoted, unquoted, slash in _ATTRIBUTE.findall(
        raw_tag, name_match.end()
    ):
        value = double_quoted or single_quoted or unquoted
        if "&" in value:
            value = _ENTITY.sub(lambda entity: _decode_entities(entity[0]), value)
        attributes.setdefault(slash or key.lower(), value)
    return name_match[1].lower(), attributes


class _Element:
    """An HTML element with its ancestor context and its selector matches per enclosing card.

    An unclosed card can cause cards to nest, so cards are indexed by nesting depth. ``texts`` and
    ``links`` list the (depth, selector index) pairs that receive the element's text and href.
    """

    def __init__(self, parent: "_Element | None", name: str, class_attr: str) -> None:
        classes = set(_CLASS.findall(class_attr))
        if AMOUNT in classes and OLD_AMOUNT not in classes:
            classes.add(OTHER_AMOUNT)
        self.parent, self.name = parent, name
        self.is_card = name == "div" and CARD_CLASS in classes
        ancestor_scopes = [
            *(parent.scopes if parent else []),
            *([set()] if self.is_card else []),
        ]
        self.scopes = [
            ancestor_classes | classes for ancestor_classes in ancestor_scopes
        ]
        self.texts, self.links = [], []
        for selector_idx, selector in enumerate(SELECTORS):
            if selector.css_class in classes and selector.tag in (None, name):
                for depth, ancestor_classes in enumerate(ancestor_scopes):
                    if selector.under is None or selector.under in ancestor_classes:
                        targets = self.links if selector.reads == "href" else self.texts
                        targets.append((depth, selector_idx))


class CardScanner:
    """Scans pages for product cards, caching tag transitions because cards repeat their markup."""

    def __init__(self, cache_size: int = 20_000) -> None:
        self._page = _Element(None, "", "")
        self._child = lru_cache(cache_size)(_Element)
        self._after = lru_cache(cache_size)(self._apply_tag)

    def _apply_tag(
        self, current: _Element, raw_tag: str | None
    ) -> tuple[_Element, _Element | None, str | None]:
        """Return the innermost open element after a tag, any card or link it opens and its href."""
        if raw_tag is None:
            return current, None, None
        name, attributes = _parse_tag(raw_tag)
        if raw_tag[0] == "/":
            closed = current
            while closed and closed.name != name:
                closed = closed.parent
            return (closed.parent if closed else current), None, None
        opened = self._child(current, name, attributes.get("class", ""))
        innermost = current if name in _VOID or "/" in attributes else opened
        return (
            innermost,
            (opened if opened.is_card or opened.links else None),
            attributes.get("href"),
        )

    def cards(self, html: str) -> list[Card]:
        """Return the page's cards in document order, each with one value per selector.

        Unclosed elements end with their parent or the page, and unmatched end tags are ignored.
        """
        cards, open_cards, current = [], {}, self._page
        tokens = _ANY_TAG.split(html)
        for raw_tag, text in zip(tokens[1::2], tokens[2::2], strict=True):
            current, opened, href = self._after(current, raw_tag)
            if opened:
                if opened.is_card:
                    cards.append([None] * len(SELECTORS))
                    open_cards[len(opened.scopes) - 1] = cards[-1]
                for depth, selector_idx in opened.links:
                    if open_cards[depth][selector_idx] is None:
                        open_cards[depth][selector_idx] = href
            if text:
                for depth, selector_idx in current.texts:
                    if (
                        open_cards[depth][selector_idx] is None
                        or SELECTORS[selector_idx].reads == "last text"
                    ):
                        open_cards[depth][selector_idx] = _decode_entities(text)
        return cards


def has_next_button(html: str) -> bool:
    """Return whether the page has an enabled next-page button."""
    for raw_tag in filter(None, _UP_TO_LIST_ITEM.findall(html)):
        classes = _CLASS.findall(_parse_tag(raw_tag)[1].get("class", ""))
        if NEXT_CLASS in classes and DISABLED_CLASS not in classes:
            return True
    return False


class _PageReader:
    """Base UDTF that skips duplicate pages within a task to avoid scanning or shuffling them."""

    def __init__(self, read: Callable[[str], object]) -> None:
        self._read, self._seen = read, set()

    def eval(self, page_id: int | None, html: str | None) -> Iterator[tuple]:
        if page_id not in self._seen:
            self._seen.add(page_id)
            yield (self._read(html or ""),)


class CardReader(_PageReader):
    """UDTF that yields the cards of the first row per ``page_id`` in a task."""

    def __init__(self) -> None:
        super().__init__(CardScanner().cards)


class NextButtonReader(_PageReader):
    """UDTF that yields whether the first row per ``page_id`` in a task has a next page."""

    def __init__(self) -> None:
        super().__init__(has_next_button)
