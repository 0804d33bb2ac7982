"""Queries that fit a model and apply it.

Supervised models are trained on about 80% of the rows. The remaining 20% are held out to
evaluate performance on unseen data.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from shelfscope.functions.categories import has_high_traction
from shelfscope.models import listing_models, segments, title_models
from shelfscope.models.price_advice import backtest, recommend_prices
from shelfscope.operators import catalogue
from shelfscope.operators.enrichment import enrich
from shelfscope.operators.sales import sales_days
from shelfscope.operators.sightings import extract_observations
from shelfscope.rules import BrandDictionary
from shelfscope.sources.scratch import checkpoint_eagerly
from shelfscope.sources.tables import read_brand_dictionary, read_table


def _is_holdout_title() -> Column:
    """Return the holdout predicate, based on title so duplicates cannot leak across the split."""
    return length("name") % 5 == 0


def _read_priced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(read_table(spark, data_dir, "stored_listings")).filter(
        col("price") > 0
    )


def _split_titles(labelled_titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all titles with a ``held_out`` flag, and the labelled training subset."""
    titles = checkpoint_eagerly(
        labelled_titles.withColumn("held_out", _is_holdout_title())
    )
    return titles, titles.filter(col("label").isNotNull() & ~col("held_out"))


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual prices for listings whose titles are in the holdout set."""
    listings = _read_priced_listings(spark, data_dir).filter(col("name").isNotNull())
    predict = listing_models.fit_price_model(listings.filter(~_is_holdout_title()))
    holdout_df = listings.filter(_is_holdout_title())
    return predict(holdout_df).select("listing_id", "price", "predicted_price")


def traction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted high-traction probability and true label for holdout listings."""
    listings = _read_priced_listings(spark, data_dir)
    is_holdout = col("listing_id") % 5 == 0
    predict = listing_models.fit_traction_model(listings.filter(~is_holdout))
    label = has_high_traction(col("sales_estimate")).alias("high_traction")
    return predict(listings.filter(is_holdout)).select(
        "listing_id", label, "probability"
    )


def brand_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each title's brand with a classifier trained on cards with an explicit brand."""
    raw = read_table(spark, data_dir, "raw_listings")
    labelled_titles = title_models.brand_labels(
        raw, read_brand_dictionary(spark, data_dir)
    )
    titles, train_df = _split_titles(labelled_titles)
    return title_models.fit_brand_classifier(train_df)(titles)


def accessory_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each title's laptop probability with a classifier trained on manual labels."""
    labels = read_table(spark, data_dir, "title_labels")
    raw = read_table(spark, data_dir, "raw_listings")
    titles, train_df = _split_titles(title_models.laptop_labels(labels, raw))
    return title_models.fit_accessory_classifier(train_df)(titles)


def market_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into six market segments by price, rating and demand."""
    return segments.cluster_listings(
        enrich(read_table(spark, data_dir, "stored_listings"))
    )


def _read_pricing_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, BrandDictionary]:
    observations = extract_observations(read_table(spark, data_dir, "raw_listings"))
    daily_sales = sales_days(read_table(spark, data_dir, "advert_sales"))
    return observations, daily_sales, read_brand_dictionary(spark, data_dir)


def optimal_price_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each advert's price to maximize expected earnings, or give a reason to keep it."""
    return recommend_prices(*_read_pricing_inputs(spark, data_dir))


def price_advice_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest price recommendations on the second half of the sales period.

    Compares seller earnings from price changes that followed or opposed the recommendation.
    """
    reports = read_table(spark, data_dir, "advert_sales")
    start_date, end_date = reports.agg(F.min("sold_on"), F.max("sold_on")).first()
    cutoff_date = start_date + (end_date - start_date) / 2 if start_date else date.max
    return backtest(*_read_pricing_inputs(spark, data_dir), cutoff_date)


def _read_brands_and_aliases(spark: SparkSession, data_dir: str) -> BrandDictionary:
    return (
        *read_brand_dictionary(spark, data_dir),
        *read_brand_dictionary(spark, data_dir, "brand_aliases"),
    )


def product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve titles into distinct products with a canonical title, brand and specifications."""
    raw = read_table(spark, data_dir, "raw_listings")
    return catalogue.build_product_catalogue(
        raw, _read_brands_and_aliases(spark, data_dir)
    )


def product_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each title to its product, for joining listings to the catalogue."""
    raw = read_table(spark, data_dir, "raw_listings")
    return catalogue.resolve_titles(raw, _read_brands_and_aliases(spark, data_dir))


def catalogue_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the catalogue's pairwise precision and recall on manually labelled title pairs."""
    raw, pairs = (
        read_table(spark, data_dir, name) for name in ("raw_listings", "title_pairs")
    )
    return catalogue.evaluate_catalogue(
        raw, pairs, _read_brands_and_aliases(spark, data_dir)
    )
