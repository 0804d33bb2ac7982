"""Tests for span detection on synthetic languages and for Viterbi decoding against brute force."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from shelfscope.llm.batches import sizes_to_offsets
from shelfscope.llm.language import identify_languages, train_language_model, viterbi
from tests.llm.corpora import collect_sorted_by_id, create_documents_df, generate_text
from tests.support import assert_rows_equal, create_df

ALPHABETS = {
    "first": "abcdefghi",
    "second": "ghijklmné",
    "third": "абвгдежз",
    "fourth": "कखगघि",
}


def _score_label_sequence(scores: np.ndarray, labels, penalty: float) -> float:
    return scores[range(len(labels)), labels].sum() - penalty * np.count_nonzero(
        np.diff(labels)
    )


def test_viterbi_finds_optimal_label_sequence():
    rng = np.random.default_rng(6)
    offsets = sizes_to_offsets(rng.integers(1, 7, 60))
    scores = rng.normal(size=(20, 3))
    score_indices = rng.integers(0, 20, offsets[-1])

    paths = viterbi(scores, score_indices, offsets, 0.8)

    for spans, (start, end) in zip(paths, pairwise(offsets), strict=True):
        doc_scores = scores[score_indices[start:end]]
        predicted = [
            language
            for span_start, span_end, language in spans
            for _ in range(span_start, span_end)
        ]
        best_score = max(
            _score_label_sequence(doc_scores, labels, 0.8)
            for labels in product(range(3), repeat=len(doc_scores))
        )
        assert len(predicted) == len(doc_scores) and _score_label_sequence(
            doc_scores, predicted, 0.8
        ) == pytest.approx(best_score)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    rows = [
        (generate_text(rng, 100, letters), lang)
        for lang, letters in ALPHABETS.items()
        for _ in range(9)
    ]
    rows += [(generate_text(rng, 9, ALPHABETS["first"]), "first")]
    rows += [(None, "none"), ("1", "digits"), ("a", None)]
    return train_language_model(create_df(spark, "text string, lang string", rows))


def test_labels_spans_in_mixed_language_text(spark, model):
    rng = random.Random(8)
    segment_specs = [("first", 40), ("second", 12), ("third", 1), ("first", 30)]
    segments = [
        generate_text(rng, count, ALPHABETS[lang].replace("ghi", ""))
        for lang, count in segment_specs
    ]
    mixed_text = "😀 " + "... ".join(segments).upper()
    loanword_text = f"{segments[0]} jklmné {segments[3]}"
    late_switch_text = f"{generate_text(rng, 20_000, ALPHABETS['first'])} {generate_text(rng, 30_000, ALPHABETS['fourth'])}"

    results = collect_sorted_by_id(
        identify_languages(
            create_documents_df(spark, [mixed_text, loanword_text, late_switch_text]),
            model,
        )
    )

    spans = [
        (span.lang, mixed_text[span.start : span.end].lower())
        for span in results[0].spans
    ]
    assert spans == [
        (lang, text) for (lang, _), text in zip(segment_specs, segments, strict=True)
    ]
    assert results[0].lang_pred == "first" and 0.75 < results[0].score < 0.9
    assert [span.lang for span in results[1].spans] == ["first"]
    assert results[2].lang_pred == "fourth"


def test_handles_text_without_letters_or_in_unknown_script(spark, model):
    assert sorted(model.languages) == sorted(ALPHABETS)
    predictions_df = identify_languages(
        create_documents_df(spark, [None, "", "1 + 2 \u0301", "漢字"]), model
    )
    undetermined = [(doc_id, "und", 0.0) for doc_id in range(3)]
    assert_rows_equal(predictions_df.drop("spans"), [*undetermined, (3, "first", 0.25)])


def test_empty_training_set_yields_undetermined_language(spark):
    empty_model = train_language_model(create_documents_df(spark, []))
    assert_rows_equal(
        identify_languages(create_documents_df(spark, ["word"]), empty_model),
        [(0, "und", 0.0, [])],
    )
