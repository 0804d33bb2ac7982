"""Tests for the ML models: holdout accuracy and valid predictions on synthetic edge cases."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shelfscope.models import features, listing_models, segments, title_models
from shelfscope.models.segments import cluster_listings
from shelfscope.operators.enrichment import enrich
from shelfscope.queries import learned
from shelfscope.sources.tables import read_table
from tests import brute_force
from tests.awkward_tables import write_tables
from tests.support import assert_rows_equal, get_data_dir, create_df, read_table_rows


@pytest.fixture(scope="module")
def sample_dir():
    return get_data_dir("sf0.01")


def _load_priced_listings(data_dir: str) -> pd.DataFrame:
    listings_pdf = pd.DataFrame(read_table_rows(data_dir, "stored_listings")).query(
        "new_money > 0"
    )
    return listings_pdf.assign(sales=listings_pdf.sales_bucket.map(brute_force.sales))


def test_price_model_beats_mean_baseline_on_holdout(spark, sample_dir):
    train_pdf = _load_priced_listings(sample_dir).query("name.str.len() % 5 > 0")
    holdout_pdf = learned.price_model(spark, sample_dir).toPandas()

    model_error = np.log(holdout_pdf.predicted_price / holdout_pdf.price).abs().mean()
    baseline_error = (
        (np.log(train_pdf.new_money).mean() - np.log(holdout_pdf.price)).abs().mean()
    )
    assert model_error <= 0.5 * baseline_error


def test_traction_model_auc_and_calibration_on_holdout(spark, sample_dir):
    holdout_pdf = learned.traction_model(spark, sample_dir).toPandas()

    probabilities = holdout_pdf.probability.to_numpy()
    labels = holdout_pdf.high_traction.to_numpy()
    auc = (np.sign(probabilities[labels, None] - probabilities[~labels]).mean() + 1) / 2
    assert auc >= 0.62
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.03)


def _title_is_held_out(row: dict) -> bool:
    return row["name"] is not None and len(row["name"]) % 5 == 0


@pytest.mark.parametrize(
    ("query", "is_held_out", "other_truth", "limit"),
    [
        (
            learned.price_model,
            _title_is_held_out,
            {"new_money": 77.0, "old_money": 99.0},
            90_000,
        ),
        (
            learned.traction_model,
            lambda row: row["listing_id"] % 5 == 0,
            {"sales_bucket": "9k"},
            1,
        ),
    ],
)
def test_edge_case_listings_get_predictions_without_holdout_label_leakage(
    spark, awkward_dir, tmp_path, query, is_held_out, other_truth, limit
):
    listings = read_table_rows(awkward_dir, "stored_listings")
    holdout_rows = [
        row for row in listings if is_held_out(row) and (row["new_money"] or 0) > 0
    ]
    for row in holdout_rows:
        row.update(other_truth)
    altered_dir = write_tables(tmp_path, {"stored_listings": listings})

    original_predictions, altered_predictions = (
        {row.listing_id: row[-1] for row in query(spark, input_dir).collect()}
        for input_dir in (awkward_dir, altered_dir)
    )

    assert set(original_predictions) == {row["listing_id"] for row in holdout_rows}
    assert all(0 < prediction <= limit for prediction in original_predictions.values())
    assert altered_predictions == pytest.approx(original_predictions)


def test_models_handle_empty_training_set(spark, awkward_dir):
    listings_df = enrich(read_table(spark, awkward_dir, "stored_listings")).filter(
        "price > 0"
    )
    for fit in (listing_models.fit_price_model, listing_models.fit_traction_model):
        assert all(
            row[-1] > 0 for row in fit(listings_df.limit(0))(listings_df).collect()
        )
    titles_df = create_df(spark, "name string, label string", [("Dell", None)])
    assert_rows_equal(
        title_models.fit_brand_classifier(titles_df.limit(0))(titles_df),
        [("Dell", None, None)],
    )


def test_brand_classifier_accuracy_on_holdout(spark, sample_dir):
    titles_pdf = learned.brand_classifier(spark, sample_dir).toPandas()

    holdout_pdf = titles_pdf[titles_pdf.held_out & titles_pdf.label.notna()]
    assert (holdout_pdf.predicted_brand == holdout_pdf.label).mean() >= 0.95
    assert (
        titles_pdf.groupby(titles_pdf.name.str.lower()).predicted_brand.nunique().max()
        == 1
    )


def test_edge_case_titles_get_majority_brand_and_prediction_from_training_labels(
    spark, awkward_dir
):
    brand_counts_by_title = defaultdict(Counter)
    for card in read_table_rows(awkward_dir, "raw_listings"):
        card_brand = brute_force.detect_brand(card["brand"], awkward_dir)
        brand_counts_by_title[card["name"]].update([card_brand] if card_brand else [])
    expected = [
        (name, max(sorted(counts), key=counts.get, default=None), len(name) % 5 == 0)
        for name, counts in brand_counts_by_title.items()
        if name is not None
    ]

    titles = learned.brand_classifier(spark, awkward_dir).collect()

    assert_rows_equal([row[:3] for row in titles], expected)
    training_labels = {row.label for row in titles if row.label and not row.held_out}
    assert {row.predicted_brand for row in titles} <= training_labels


def test_accessory_classifier_balanced_accuracy_on_holdout(spark, sample_dir):
    titles_pdf = learned.accessory_classifier(spark, sample_dir).toPandas()

    holdout_pdf = titles_pdf[titles_pdf.held_out & titles_pdf.label.notna()]
    recalls = (
        (holdout_pdf.predicted_laptop == holdout_pdf.label)
        .groupby(holdout_pdf.label)
        .mean()
    )
    assert len(recalls) == 2 and recalls.mean() >= 0.9
    scores_by_title = titles_pdf.groupby(titles_pdf.name.str.lower()).laptop_score
    assert (scores_by_title.max() - scores_by_title.min()).max() == 0


def test_edge_case_titles_get_majority_label_and_laptop_score(spark, awkward_dir):
    vote_margins = Counter(
        {card["name"]: 0 for card in read_table_rows(awkward_dir, "raw_listings")}
    )
    for row in read_table_rows(awkward_dir, "title_labels"):
        vote_margins[row["name"]] += {True: 1, False: -1, None: 0}[row["is_laptop"]]
    del vote_margins[None]

    titles = learned.accessory_classifier(spark, awkward_dir).collect()

    expected = [
        (name, margin > 0 if margin else None) for name, margin in vote_margins.items()
    ]
    assert_rows_equal([row[:2] for row in titles], expected)
    for row in titles:
        assert 0 <= row.laptop_score <= 1
        assert row.predicted_laptop == (row.laptop_score >= 0.5)


def test_clusters_are_compact_and_numbered_by_mean_price(spark, data_dir):
    listings_pdf = (
        _load_priced_listings(data_dir)
        .query("reviews_rating_number > 0")
        .set_index("listing_id")
    )
    feature_columns = np.log(
        listings_pdf.new_money
    ), listings_pdf.reviews_rating_number.clip(upper=5)
    points = pd.concat([*feature_columns, np.log1p(listings_pdf.sales)], axis=1)
    points = (points - points.mean()) / points.std(ddof=0)

    actual_pdf = (
        learned.market_clusters(spark, data_dir).toPandas().set_index("listing_id")
    )

    assert sorted(actual_pdf.index) == sorted(listings_pdf.index)
    actual_pdf = actual_pdf.loc[listings_pdf.index]
    centroids = points.groupby(actual_pdf.cluster_no).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(actual_pdf)), actual_pdf.cluster_no - 1
    ]
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert (
        listings_pdf.new_money.groupby(actual_pdf.cluster_no)
        .mean()
        .is_monotonic_increasing
    )
    assert actual_pdf.distance.to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances**2).sum() <= 0.45 * (points**2).to_numpy().sum()
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.95


@pytest.mark.parametrize("prices", [[3333.33], [3333.33, 4000.0]])
def test_fewer_distinct_points_than_clusters(spark, awkward_dir, tmp_path, prices):
    constant_features = {"reviews_rating_number": 4.7, "sales_bucket": "+25"}
    stored_rows = read_table_rows(awkward_dir, "stored_listings")
    listings = [
        row | constant_features | {"new_money": price}
        for row in stored_rows
        for price in prices
    ]
    input_dir = write_tables(tmp_path, {"stored_listings": listings})

    actual_df = cluster_listings(
        enrich(read_table(spark, input_dir, "stored_listings").repartition(7))
    )

    expected = [(index + 1, 0.0) for index in range(len(prices))]
    assert_rows_equal(
        actual_df.select("cluster_no", F.round("distance", 9)).distinct(), expected
    )


def test_token_outside_1000_most_frequent_determines_prediction(spark):
    common_rows = [
        (f"word{index}", index % 2 == 0) for index in range(1200) for _ in range(13)
    ]
    rare_rows = [("sleeve", False), ("ultrabook", True)]
    titles_df = create_df(
        spark, "name string, label boolean", common_rows + rare_rows * 12
    )
    listings_df = enrich(
        titles_df.selectExpr(
            "name",
            "name AS seller",
            "'Dell' AS brand",
            "2000D AS new_money",
            "2000D AS old_money",
            "4.5D AS reviews_rating_number",
            "if(label, '500', '5') AS sales_bucket",
        )
    )
    priced_df = listings_df.withColumns(
        {
            "price": expr("if(sales_estimate > 5, 8000D, 1000D)"),
            "demand_level": lit("0-100"),
        }
    )

    def predict_rare_titles(fit, df, column):
        predictions_df = fit(df)(df.filter(~col("name").startswith("word")))
        return [
            value
            for _, value in sorted(
                predictions_df.select("name", column).distinct().collect()
            )
        ]

    assert predict_rare_titles(
        title_models.fit_accessory_classifier, titles_df, "predicted_laptop"
    ) == [0, 1]
    sleeve_price, ultrabook_price = predict_rare_titles(
        listing_models.fit_price_model, priced_df, "predicted_price"
    )
    assert sleeve_price < 1500 and ultrabook_price > 6000
    sleeve_prob, ultrabook_prob = predict_rare_titles(
        listing_models.fit_traction_model, listings_df, "probability"
    )
    assert sleeve_prob < 0.4 and ultrabook_prob > 0.6


@pytest.mark.parametrize(
    "query", [learned.price_model, learned.traction_model, learned.market_clusters]
)
def test_models_converge_or_log_non_convergence(
    spark, awkward_dir, monkeypatch, caplog, query
):
    query(spark, awkward_dir)
    assert "did not converge" not in caplog.text
    for module in (features, listing_models, segments):
        monkeypatch.setattr(module, "MAX_STEPS", 1)
    query(spark, awkward_dir)
    assert "did not converge" in caplog.text
