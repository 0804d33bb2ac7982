"""Extraction of laptop specifications from listing titles."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    translate,
    trim,
    upper,
)

from shelfscope.functions.words import text_before_terms, has_term, extract_words

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"

# Letters followed by three or more digits, e.g. "x515ea", excluding component names.
_MODEL_PATTERN = rf"{_START}(?!ssd|ddr|rtx|gtx)([a-z]{{1,4}}[0-9]{{3,}}[a-z0-9]*){_END}"
# Fallback without a model code: a series name and number, e.g. "aspire 3" or "inspiron 15 3520".
_NON_SERIES_PATTERN = (
    "notebook|laptop|ssd|emmc|ram|memória|tela|windows|win|usb|ryzen|core|ultra|com"
)
_SERIES_PATTERN = (
    rf"{_START}(?!(?:{_NON_SERIES_PATTERN}) )(\p{{L}}{{3,}} [0-9]{{1,4}}(?: [0-9]{{4}})?){_END}"
    r"(?![.,][0-9]| ?(?:\"|”|''|pol))"
)
# A known CPU name, or any family name followed by a tier such as "c5".
_CPU_PATTERN = rf"{_START}(ryzen [0-9]|celeron|pentium|athlon|[im][0-9]|[a-z]+ (?![im])[a-z][0-9]){_END}"
# Only some sellers include the CPU number, e.g. "n4020" or "1135g7". It is not a model code.
_NUMBERED_CPU_PATTERN = rf"{_CPU_PATTERN}[ -](?:[nj][0-9]{{3,4}}|[0-9]{{4,5}}(?!gb)(?:[a-z]{{1,2}}[0-9]?)?){_END}"
# A size below 100 GB is treated as RAM, unless followed by a drive type with no size of its own.
_DRIVE_WITHOUT_SIZE_PATTERN = r" (?:ssd|emmc|hd)(?![ /_]?(?:[0-9]{3}|[0-9] ?tb))"
_MEMORY_PATTERN = rf"{_START}([1-9][0-9]?) ?gb{_END}(?!{_DRIVE_WITHOUT_SIZE_PATTERN})"
_SMALL_STORAGE_PATTERN = rf"{_START}([1-9][0-9]) ?gb{_DRIVE_WITHOUT_SIZE_PATTERN}"
_STORAGE_PATTERN = (
    rf"{_START}(?:ssd[ /_]?|(?=[0-9]+ ?(?:gb|ssd)))([0-9]{{3,4}})(?![0-9])"
)
_TERABYTES_PATTERN = rf"{_START}([1-8]) ?tb{_END}"
_SCREEN_PATTERN = rf"{_START}(1[0-8](?:[.,][0-9])?) ?(?:\"|”|''|pol)"

# Promotional terms that sellers add to a title but that do not identify the product.
_PROMO_PATTERN = (
    rf"{_START}(?:lote [0-9]+|novo|oferta|promoção|original|lacrado|garantia){_END}"
)

# Normalize formatting that varies by seller: units, hyphens in model codes and CPU numbers.
_NORMALIZATION_RULES = (
    (r"(?U)\s+", " "),
    (f" ?{_PROMO_PATTERN}", ""),
    (rf"(?<=[0-9]) (?=(?:gb|tb|w){_END})", ""),
    (rf"{_START}(?!ssd)([a-z]{{1,4}})-(?=[0-9]{{3}})", "$1"),
    (_NUMBERED_CPU_PATTERN, "$1"),
)

# Keywords that distinguish laptops from laptop-compatible accessories.
_LAPTOP_KEYWORDS = ("notebook", "laptop")
_COMPATIBILITY_KEYWORDS = (
    "para notebook",
    "para laptop",
    "compatível",
    "serve em",
    "serve no",
    "reposição",
)
# Components whose capacity could be mistaken for a laptop's RAM.
_MEMORY_STORAGE_KEYWORDS = (
    "memória",
    "memoria",
    "pente",
    "ram",
    "ssd",
    "pendrive",
    "cartão",
)


def normalize_title(title: Column) -> Column:
    """Lowercase a title, collapse whitespace, strip promotional terms and standardize spelling."""
    normalized_title = lower(title)
    for pattern, replacement in _NORMALIZATION_RULES:
        normalized_title = regexp_replace(normalized_title, pattern, replacement)
    return trim(normalized_title)


def _starts_with(normalized_title: Column, keywords: Sequence[str]) -> Column:
    return normalized_title.rlike(
        rf"^[^\p{{L}}\p{{N}}]*+(?:{'|'.join(keywords)}){_END}"
    )


def leading_words(normalized_title: Column, brand_keywords: Sequence[str]) -> Column:
    """Return the words before the first model code or laptop, compatibility or brand keyword."""
    prefix = regexp_replace(normalized_title, f"{_MODEL_PATTERN}.*", "")
    return extract_words(
        text_before_terms(
            prefix,
            [*_LAPTOP_KEYWORDS, *_COMPATIBILITY_KEYWORDS, "para", *brand_keywords],
        )
    )


def trailing_words(normalized_title: Column) -> Column:
    """Return the words after the model code, up to the first compatibility keyword."""
    return extract_words(
        text_before_terms(
            regexp_extract(normalized_title, f"{_MODEL_PATTERN}(.*)", 2),
            _COMPATIBILITY_KEYWORDS,
        )
    )


def is_accessory(
    normalized_title: Column, prefix_words: Column, cpu: Column, ram_gb: Column
) -> Column:
    """Return whether a title describes a laptop accessory, even if it lists laptop specs."""
    mentions_laptop = has_term(normalized_title, _LAPTOP_KEYWORDS)
    mentions_part = _starts_with(normalized_title, _MEMORY_STORAGE_KEYWORDS) | (
        mentions_laptop & (size(prefix_words) > 0)
    )
    is_likely_accessory = cpu.isNull() & (
        mentions_part | (ram_gb.isNull() & ~mentions_laptop)
    )
    return ~_starts_with(normalized_title, _LAPTOP_KEYWORDS) & (
        has_term(normalized_title, _COMPATIBILITY_KEYWORDS) | is_likely_accessory
    )


def extract_specs(normalized_title: Column) -> dict[str, Column]:
    """Extract model, CPU, RAM, storage and screen size from a normalized title; null if absent."""

    def extract_or_null(pattern: str) -> Column:
        return nullif(regexp_extract(normalized_title, pattern, 1), lit(""))

    return {
        "model": upper(
            coalesce(extract_or_null(_MODEL_PATTERN), extract_or_null(_SERIES_PATTERN))
        ),
        "cpu": extract_or_null(_CPU_PATTERN),
        "ram_gb": extract_or_null(_MEMORY_PATTERN).cast("int"),
        "storage_gb": coalesce(
            extract_or_null(_STORAGE_PATTERN).cast("int"),
            extract_or_null(_TERABYTES_PATTERN).cast("int") * 1024,
            extract_or_null(_SMALL_STORAGE_PATTERN).cast("int"),
        ),
        "screen_inches": translate(extract_or_null(_SCREEN_PATTERN), ",", ".").cast(
            "double"
        ),
    }
