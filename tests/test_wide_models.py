"""Tests for sharded training of models with high-dimensional features. All rows are synthetic."""

import random

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from shelfscope.models import features, listing_models, sharded, title_models
from tests.support import create_df


@pytest.fixture
def no_gathering(monkeypatch):
    monkeypatch.setattr(
        Estimator, "fit", lambda *_: pytest.fail("whole gradients are gathered")
    )


@pytest.mark.parametrize("objective", [sharded.logistic, sharded.least_squares])
def test_sharded_training_converges_to_exact_optimum(spark, monkeypatch, objective):
    monkeypatch.setattr(sharded, "_BLOCK_ROWS", 200)
    monkeypatch.setattr(sharded, "_STEPS_PER_CHECKPOINT", 3)
    rng = random.Random(1)
    token_lists = [rng.sample(range(40), rng.randrange(4)) for _ in range(600)]
    titles = [
        (" ".join(map(str, tokens)) or None, float(sum(tokens) > rng.randrange(60)))
        for tokens in token_lists
    ]
    training_df = create_df(spark, "name string, label double", titles)
    encoded_df = features.fit_encoder(training_df, features.title_tokens())(training_df)
    training_objective = objective(0.4, 2)

    score, _ = sharded.fit_linear_model(
        encoded_df, len(titles), "name", training_objective, features.MAX_STEPS
    )

    rows = encoded_df.select("features", "label", score.alias("score")).collect()
    design_matrix = np.array([[*row.features.toArray(), 1] for row in rows])
    design_matrix = design_matrix[:, design_matrix.any(axis=0)]
    labels = np.array([row.label for row in rows])
    penalty = np.diag([2] * (design_matrix.shape[1] - 1) + [0])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(500):
        gradient = (
            design_matrix.T
            @ training_objective.loss(design_matrix @ weights, labels)[1]
            + penalty @ weights
        )
        weights -= np.linalg.solve(design_matrix.T @ design_matrix + penalty, gradient)
    assert [row.score for row in rows] == pytest.approx(
        design_matrix @ weights, abs=0.01
    )


def _create_high_cardinality_listings(spark):
    """Create 20,000 listings with unique sellers and model codes. Only Dell has high prices and sales."""
    return spark.range(20_000).selectExpr(
        "concat('Notebook X', id) AS name",
        "concat('Loja ', id) AS seller",
        "if(id % 2 = 0, 'Dell', NULL) AS brand",
        "if(id % 2 = 0, 8000D, 1000D) AS price",
        "if(id % 2 = 0, 500, 5) AS sales_estimate",
        "0D AS discount_pct",
        "4.5D AS rating",
        "'0-100' AS demand_level",
    )


def test_traction_model_uses_sharded_training_for_many_sellers(spark, no_gathering):
    listings_df = _create_high_cardinality_listings(spark)
    predictions = listing_models.fit_traction_model(listings_df)(listings_df).toPandas()
    assert list(predictions.columns) == [*listings_df.columns, "probability"]
    assert (
        predictions.probability - (predictions.sales_estimate == 500)
    ).abs().max() < 0.01


def test_accessory_classifier_uses_sharded_training_for_large_vocabulary(
    spark, no_gathering
):
    training_df = spark.range(20_000).selectExpr(
        "concat(if(id % 2 = 0, 'Notebook X', 'Capa X'), id) AS name",
        "id % 2 = 0 AS label",
    )
    unseen_df = create_df(
        spark, "name string", [("",), ("Capa nova",), ("CAPA NOVA",), ("Notebook",)]
    )

    predictions_df = title_models.fit_accessory_classifier(training_df)(unseen_df)

    scores = dict(predictions_df.select("name", "laptop_score").collect())
    assert scores["CAPA NOVA"] == scores["Capa nova"] < 0.01
    assert 0 < scores[""] < 0.99 < scores["Notebook"]


def test_price_model_uses_sharded_training_for_large_vocabulary(spark, no_gathering):
    listings_df = _create_high_cardinality_listings(spark)
    predictions = listing_models.fit_price_model(listings_df)(listings_df).toPandas()
    assert list(predictions.columns) == [*listings_df.columns, "predicted_price"]
    # Hash collision: one low-priced listing's model code shares the expensive brand's feature index.
    is_close = (predictions.predicted_price / predictions.price - 1).abs() < 0.01
    assert list(predictions.name[~is_close]) == ["Notebook X1779"]
