"""Tests for phrase and proximity search, checked against a brute-force sliding-window search."""

import random
import re

import pytest

from shelfscope.llm import decontamination
from shelfscope.llm.decontamination import OverlapConfig
from shelfscope.scaling import groups
from tests.llm.corpora import collect_sorted_by_id, create_documents_df, generate_text
from tests.support import assert_rows_equal, create_df

BENCHMARK_SCHEMA = "item_id long, text string"


def _tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def _find_match_end(
    words: list[str], start: int, phrase: list[str], slop: int
) -> int | None:
    remaining = list(phrase)
    for end, word in enumerate(words[start : start + len(phrase) + slop], start + 1):
        remaining = remaining[word == remaining[0] :]
        if not remaining:
            return end
    return None


def _compute_expected_overlap(
    text: str | None, items: list[tuple], overlap: OverlapConfig
) -> tuple:
    words = _tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, _tokenize(item_text)) for item_id, item_text in items
    ):
        for offset in range(
            max(len(item_words) - overlap.window_words, 0) + bool(item_words)
        ):
            phrase = item_words[offset : offset + overlap.window_words]
            for start in (i for i, word in enumerate(words) if word == phrase[0]):
                if end := _find_match_end(words, start, phrase, overlap.slop):
                    hit_positions.update(range(start, end))
                    matched_ids.add(item_id)
    item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    ("overlap", "broadcast_bytes"),
    [
        (OverlapConfig(window_words=4), groups.MAX_BROADCAST_BYTES),
        (OverlapConfig(window_words=5, slop=2, probes=3), -1),
    ],
)
def test_find_contamination_matches_brute_force(
    spark, monkeypatch, overlap, broadcast_bytes
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(12)

    def random_text(count):
        words = rng.choices(["a", "A", "b", "c1", "é", "É", "Xé", "xé", "😀"], k=count)
        return "".join(word + rng.choice([" ", "_", ".\n", "\x7f"]) for word in words)

    items = [(item_id, random_text(rng.randrange(3, 9))) for item_id in range(14)]
    items += [
        items[0],
        (None, random_text(3)),
        (20, None),
        (21, "..."),
        (22, "rare"),
        (23, "a absent b"),
    ]
    texts = [random_text(rng.randrange(60)) for _ in range(300)] + [
        None,
        "",
        "RARE",
        "a\xa0rare",
    ]

    result_df = decontamination.find_contamination(
        create_documents_df(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, items),
        overlap,
    )

    expected = [
        (doc_id, *_compute_expected_overlap(text, items, overlap))
        for doc_id, text in enumerate(texts)
    ]
    assert 50 < sum(row[-1] for row in expected) < 290
    assert_rows_equal(result_df.drop("matches"), expected)


def test_persisted_index_detects_five_percent_overlap_at_document_end(spark, tmp_path):
    rng = random.Random(13)
    item_text = generate_text(rng, 13)
    texts = [
        f"{generate_text(rng, count)} {item_text}" for count in (247, 248, 100_000)
    ] + [f"{item_text} " * 5000]
    corpus_df = create_documents_df(spark, texts)
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(1, item_text)])
    decontamination.build_index(corpus_df).write.parquet(f"{tmp_path}/index")
    index_df = spark.read.parquet(f"{tmp_path}/index")

    results = collect_sorted_by_id(
        decontamination.find_contamination(corpus_df, benchmark_df, index=index_df)
    )
    clean_rows = collect_sorted_by_id(
        decontamination.drop_contaminated(corpus_df, benchmark_df, index=index_df)
    )

    assert [row.n_hit for row in results] == [13, 13, 13, 65_000]
    assert results[2].matches == [(100_000, 100_013, ["1"])]
    assert [row.doc_id for row in clean_rows] == [1, 2]


def test_drop_contaminated_handles_shared_instruction_without_item_ids(spark):
    rng = random.Random(21)
    instruction = generate_text(rng, 20)
    benchmark_df = create_df(
        spark,
        "text string",
        [(f"{instruction} {generate_text(rng, 3)}",) for _ in range(500)],
    )
    corpus_df = create_documents_df(
        spark, [f"{generate_text(rng, 40)} {instruction}", generate_text(rng, 60), None]
    )
    assert_rows_equal(
        decontamination.drop_contaminated(corpus_df, benchmark_df).select("doc_id"),
        [(1,), (2,)],
    )
