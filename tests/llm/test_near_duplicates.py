"""Tests for near-duplicate clustering, checked against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from shelfscope.llm import near_duplicates
from shelfscope.llm.minhash import SimilarityConfig
from shelfscope.scaling import groups
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    generate_text,
    generate_words,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    create_df,
    session_settings,
)


def _compute_expected_clusters(texts: list[str | None]) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            - {()}
        )
    labels = np.arange(len(texts))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 75 * (len(a) + len(b) - len(a & b)):
            labels[labels == labels[[i, j]].max()] = labels[[i, j]].min()
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels.tolist())
    ]


def _apply_random_edits(rng: random.Random, original: list[str], num_edits: int) -> str:
    words = list(original)
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.choice([0, 1])] = rng.choice(
            [[], ["the"], generate_words(rng, 1)]
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(10)
    cluster_words, chain_words, threshold_words, long_doc_words = (
        generate_words(rng, count) for count in (90, 200, 104, 40_000)
    )
    shared_prefix = generate_text(rng, 40)
    texts = [
        *(
            _apply_random_edits(rng, cluster_words, rng.randrange(6))
            for _ in range(250)
        ),
        *(" ".join(chain_words[start : start + 80]) for start in range(0, 120, 2)),
        *(
            f"{shared_prefix} {generate_text(rng, rng.randrange(3, 40))}"
            for _ in range(80)
        ),
        *(
            " ".join(words)
            for words in (
                threshold_words,
                threshold_words[:79],
                threshold_words[26:],
                long_doc_words,
                long_doc_words[:35_000],
            )
        ),
        *(
            None,
            None,
            "",
            " \t",
            "One two",
            "one\nTWO ",
            "two one",
            "É",
            "é",
            "a a a a a a a",
        ),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_members", [1024, 8])
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, monkeypatch, texts, block_members
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block_members << 10)
    monkeypatch.setattr(groups, "HOT_KEY_ROWS", 10 * block_members)
    with session_settings(spark, NO_BROADCAST_CONF):
        assert_rows_equal(
            near_duplicates.group_near_duplicates(create_documents_df(spark, texts)),
            _compute_expected_clusters(texts),
        )


def test_minhash_agreement_rate_is_consistent_with_match_threshold():
    rng = random.Random(11)
    similarity = SimilarityConfig()
    match_counts = []
    for _ in range(3000):
        original = generate_words(rng, 44)
        shingle_sets = (
            similarity.shingles(" ".join(words).encode())
            for words in (original, original[:34])
        )
        match_counts.append(np.equal(*map(similarity.signature, shingle_sets)).sum())
    assert (np.mean(match_counts), np.var(match_counts)) == pytest.approx(
        (48, 12), abs=1
    )
    assert min(match_counts) >= similarity.min_matches == 30


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    rows = [
        (4, "a b"),
        (4, "a b"),
        (None, "a b"),
        (9, "A B"),
        (4, "c"),
        (None, "d"),
        (5, None),
    ]
    documents_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(documents_df).select(
        "doc_id", "text"
    )
    assert_rows_equal(deduplicated_df, [(4, "a b"), (4, "c"), (None, "d"), (5, None)])
