"""Tests for brand keyword and noise term matching. All titles are synthetic."""

import random
from functools import partial

import pytest

from shelfscope.functions import words
from shelfscope.rules import BRAND_ALIASES, BRAND_KEYWORDS, DEFAULT_RULES, NOISE_TERMS
from tests import brute_force
from tests.support import evaluate_column_function


def test_brand_uses_first_matching_keyword_in_dictionary_order(spark):
    cases = {
        "Notebook HP 256 G9": "HP",
        "MACBOOK air m2": "Apple",
        "Galaxy Book4 360": "Samsung",
        "Legion Slim": "Lenovo",
        "CONCÓRDIA C5": "Concórdia",
        "Concordia C5": None,
        "Lenovo ou Dell": "Dell",
        "Dell programador": "Asus",
        "Ideapad 3": None,
        "": None,
        None: None,
    }
    actual = evaluate_column_function(
        spark, partial(words.brand_of, dictionary=BRAND_KEYWORDS), cases
    )
    assert actual == list(cases.values())


def test_canonical_brands_resolve_to_themselves(spark):
    brands = DEFAULT_RULES.canonical_brands
    assert len(brands) == 23
    assert (
        evaluate_column_function(
            spark, partial(words.brand_of, dictionary=BRAND_KEYWORDS), brands
        )
        == brands
    )


def test_first_named_brand_uses_leftmost_whole_word_match(spark):
    resolve_brand = partial(
        words.first_named_brand, dictionary=(*BRAND_KEYWORDS, *BRAND_ALIASES)
    )
    titles = [
        "Lenovo ou Dell",
        "Programador: DELL",
        "Ideapad, melhor que HP",
        "Outro",
        None,
    ]
    assert evaluate_column_function(spark, resolve_brand, titles) == [
        "Lenovo",
        "Dell",
        "Lenovo",
        None,
        None,
    ]


def test_noise_terms_match_whole_words_case_insensitively(spark):
    cases = {
        "Acer SSD/256": True,
        "Acer 256ssd": False,
        "PEÇAS Dell": True,
        "Dell Paraíba": False,
        "Memória 8GB": False,
        "compatible com Dell": True,
        "Dell compatible ": False,
        "": False,
        None: None,
    }
    actual = evaluate_column_function(
        spark, partial(words.has_term, terms=NOISE_TERMS), cases
    )
    assert actual == list(cases.values())


@pytest.mark.parametrize(
    "terms",
    [
        ["a", "ab", "a b", "b ", "é", "a"],
        ["-a", "a+", "(b)", "a.b", "\\"],
        ["_", "1"],
        [],
    ],
)
def test_term_search_matches_word_boundary_reference_on_random_text(spark, terms):
    rng = random.Random(5)
    alphabet = "aaabbAB   éÉé_1²-+().\\\n🔥"
    titles = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(3000)]
    expected = [
        sorted(brute_force.find_matching_terms(title, terms)) for title in titles
    ]

    actual = evaluate_column_function(
        spark, partial(words.terms_in, terms=terms), titles
    )
    assert list(map(sorted, actual)) == expected
    has_match = evaluate_column_function(
        spark, partial(words.has_term, terms=terms), titles
    )
    assert has_match == list(map(bool, expected))


def test_matches_term_at_end_of_very_long_title(spark):
    title = "Notebook Dell " * 20_000 + "capa"
    assert evaluate_column_function(
        spark, partial(words.has_term, terms=NOISE_TERMS), [title]
    ) == [True]


def test_empty_dictionary_returns_null_brand(spark):
    for resolve_brand in (words.brand_of, words.first_named_brand):
        assert evaluate_column_function(
            spark, partial(resolve_brand, dictionary=()), ["Dell"]
        ) == [None]
