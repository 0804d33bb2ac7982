"""Tests for ordinal regression using known parameters, synthetic insults and held-out labels."""

import random

import numpy as np
import pytest

from shelfscope.llm.ordinal import fit_ordinal
from shelfscope.llm.toxicity import score_severity, train_severity_model
from shelfscope.sources.tables import read_table
from tests.llm.corpora import collect_sorted_by_id, create_documents_df, generate_words
from tests.support import assert_rows_equal, get_data_dir, create_df

LABEL_SCHEMA = "doc_id long, toxic int"


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(14)
    features = rng.normal(size=(20_000, 3))
    weights = [2.0, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 3.0]
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )

    fitted_params = fit_ordinal(
        *features.nonzero(), features.ravel(), grades, ridge=1.0
    )

    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.08
    )


def test_classifies_four_severity_grades_in_unseen_texts(spark):
    rng = random.Random(15)
    vocabulary = generate_words(rng, 300)
    insults = [["hello"], ["meh", "pfft"], ["grr", "argh"], ["zounds"]]
    grades = rng.choices(range(4), [4, 2, 1, 1], k=900)
    texts = [
        " ".join(rng.choices(vocabulary, k=50) + rng.choices(insults[g], k=3))
        for g in grades
    ]
    corpus_df = create_documents_df(spark, texts)
    edge_case_labels = [(None, 3), (0, None), (-1, 9), (grades.index(3), 0)]
    labels_df = create_df(
        spark, LABEL_SCHEMA, [*enumerate(grades[:700]), *edge_case_labels]
    )

    model = train_severity_model(corpus_df, labels_df, max_examples=500)
    held_out_rows = collect_sorted_by_id(score_severity(corpus_df, model))[700:]

    assert list(model.grades) == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    assert [row.grade for row in held_out_rows] == grades[700:]
    assert [row.expected_severity for row in held_out_rows] == pytest.approx(
        grades[700:], abs=0.2
    )
    assert all(sum(row.probabilities) == pytest.approx(1) for row in held_out_rows)


def test_detects_unseen_insult_variants(spark):
    rng = random.Random(23)
    vocabulary = generate_words(rng, 300)
    grades = rng.choices(range(2), [4, 1], k=400)
    variants_per_doc = [
        [f"größl{suffix}" for suffix in generate_words(rng, 3 * grade)]
        for grade in grades
    ]
    corpus_df = create_documents_df(
        spark,
        [
            " ".join(rng.choices(vocabulary, k=50) + variants)
            for variants in variants_per_doc
        ],
    )

    model = train_severity_model(
        corpus_df, create_df(spark, LABEL_SCHEMA, enumerate(grades[:300]))
    )

    assert [
        row.grade
        for row in collect_sorted_by_id(score_severity(corpus_df, model))[300:]
    ] == grades[300:]


def test_recall_and_false_positive_rate_on_held_out_documents(spark):
    corpus_df, labels_df = (
        read_table(spark, get_data_dir("sf0.1"), t) for t in ("documents", "labels")
    )
    model = train_severity_model(corpus_df, labels_df.filter("doc_id % 4 > 0"))
    ground_truth_df = labels_df.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )

    scored_pdf = (
        score_severity(corpus_df, model).join(ground_truth_df, "doc_id").toPandas()
    )

    assert scored_pdf.toxic[scored_pdf.truth].mean() >= 0.9
    assert scored_pdf.toxic[~scored_pdf.truth].mean() <= 0.01


@pytest.mark.parametrize(("labels", "grade"), [([], 0.0), ([(0, 2), (1, 2)], 2.0)])
def test_fewer_than_two_grades_yield_constant_predictions(spark, labels, grade):
    corpus_df = create_documents_df(spark, ["word", None])
    scored_df = score_severity(
        corpus_df,
        train_severity_model(corpus_df, create_df(spark, LABEL_SCHEMA, labels)),
    )
    assert_rows_equal(
        scored_df, [(doc_id, grade, grade, False, [1.0]) for doc_id in range(2)]
    )
