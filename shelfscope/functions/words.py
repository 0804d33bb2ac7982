"""Case-insensitive, accent-sensitive keyword and whole-word matching in titles."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    concat,
    contains,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    split,
    substr,
    when,
)

from shelfscope.rules import UNKNOWN_BRAND, BrandDictionary

# Java's \b treats combining accents as word characters, so boundaries are defined explicitly.
_WORD_CHARACTER = r"[\p{L}\p{N}_]"
_NON_WORD_CHARACTER = r"[^\p{L}\p{N}_]"
_NEVER_MATCH_PATTERN = "((?!))"


def first_match(
    text: Column, keyword_values: Iterable[tuple[str, str | int]], data_type: str
) -> Column:
    """Return the value of the first keyword that ``text`` contains, cast to ``data_type``.

    Precedence follows the order of ``keyword_values``, not the position in the text. Keywords
    match as substrings, including inside longer words. Returns null if nothing matches.
    """
    lowered = lower(text)
    case_expr = None
    for keyword, value in keyword_values:
        add_case = when if case_expr is None else case_expr.when
        case_expr = add_case(contains(lowered, lit(keyword.lower())), value)
    return (lit(None) if case_expr is None else case_expr).cast(data_type)


def brand_of(text: Column, dictionary: BrandDictionary) -> Column:
    """Return the canonical brand matched in the text, or null if there is none."""
    return first_match(text, dictionary, "string")


def brand_text() -> Column:
    """Return the text for brand matching: ``brand`` if non-null (even if empty), else the title."""
    return coalesce("brand", "name")


def brand_or_unknown(brand: Column) -> Column:
    """Fill null brands with ``UNKNOWN_BRAND`` so reports can group and filter on them."""
    return coalesce(brand, lit(UNKNOWN_BRAND))


def _build_alternation_pattern(terms: Iterable[str]) -> str:
    """Build a longest-first regex alternation that tests each initial character only once."""
    suffixes_by_initial: dict[str, list[str]] = {}
    for term in sorted(terms, key=len, reverse=True):
        suffixes_by_initial.setdefault(re.escape(term[0]), []).append(
            re.escape(term[1:])
        )
    return "|".join(
        f"{initial}(?:{'|'.join(suffixes)})"
        for initial, suffixes in suffixes_by_initial.items()
    )


def _build_whole_word_pattern(terms: Iterable[str]) -> str:
    """Build a regex that matches any term as a whole word in ``_lower_and_pad`` output.

    A match consumes the character before the term, which is faster than a lookbehind.
    """

    def get_boundary_pattern(char: str) -> str:
        return _NON_WORD_CHARACTER if re.match(r"\w", char) else _WORD_CHARACTER

    terms_by_boundaries: dict[tuple[str, str], list[str]] = {}
    for term in terms:
        terms_by_boundaries.setdefault(
            (get_boundary_pattern(term[0]), get_boundary_pattern(term[-1])), []
        ).append(term)
    pattern = "|".join(
        f"{before}({_build_alternation_pattern(group)})(?={after})"
        for (before, after), group in terms_by_boundaries.items()
    )
    return pattern or _NEVER_MATCH_PATTERN


def _lower_and_pad(text: Column) -> Column:
    """Lowercase the text and pad each end with a space to act as a word boundary."""
    return concat(lit(" "), lower(text), lit(" "))


def distinct_terms(terms: Iterable[str]) -> list[str]:
    """Lowercase, deduplicate and sort the non-empty terms."""
    return sorted({term.lower() for term in terms if term})


def has_term(text: Column, terms: Sequence[str]) -> Column:
    """Return whether any term occurs in the text as a whole word, or null for null text."""
    return _lower_and_pad(text).rlike(_build_whole_word_pattern(distinct_terms(terms)))


def text_before_terms(text: Column, terms: Sequence[str]) -> Column:
    """Return the lowercased text before the first whole-word match, or all of it if none."""
    return split(
        _lower_and_pad(text), _build_whole_word_pattern(distinct_terms(terms)), 2
    )[0]


def terms_in(text: Column, terms: Sequence[str]) -> Column:
    """Return the distinct terms that occur as whole words, including overlapping matches.

    Single words cannot overlap, so one regex finds them all; phrases are matched individually.
    """
    padded = _lower_and_pad(coalesce(text, lit("")))
    search_terms = distinct_terms(terms)
    words = [term for term in search_terms if re.fullmatch(r"\w+", term)]
    phrase_matches = [
        when(
            padded.contains(term) & padded.rlike(_build_whole_word_pattern([term])),
            term,
        )
        for term in search_terms
        if term not in words
    ]
    word_matches = regexp_extract_all(padded, lit(_build_whole_word_pattern(words)), 1)
    return array_except(concat(word_matches, array(*phrase_matches)), array(lit(None)))


def first_named_brand(text: Column, dictionary: BrandDictionary) -> Column:
    """Return the brand of the leftmost whole-word keyword match, or null if there is none."""
    brand_by_keyword = {
        keyword.lower(): brand for keyword, brand in reversed(dictionary)
    }
    matched_keyword = substr(
        regexp_extract(
            _lower_and_pad(text), _build_whole_word_pattern(brand_by_keyword), 0
        ),
        lit(2),
    )
    position = array_position(
        lit(list(brand_by_keyword)).cast("array<string>"), matched_keyword
    )
    return get(
        lit(list(brand_by_keyword.values())).cast("array<string>"),
        position.cast("int") - 1,
    )


def extract_words(text: Column) -> Column:
    """Tokenize the text into lowercase alphanumeric words, preserving their order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
