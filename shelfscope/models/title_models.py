"""Classifiers that predict a product's brand, and whether it is a laptop, from its title.

Both models use only the lowercased tokens of ``name`` and train on a ``label`` column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
    nullif,
    struct,
    when,
)

from shelfscope.functions.words import brand_of
from shelfscope.models.features import (
    Model,
    fit_encoder,
    fit_binary_classifier,
    title_tokens,
)
from shelfscope.rules import BrandDictionary
from shelfscope.scaling.groups import salted_lookup


def brand_labels(raw: DataFrame, dictionary: BrandDictionary) -> DataFrame:
    """Label each distinct title with the most frequent known brand on its cards, or null."""
    brand_counts = raw.filter(col("name").isNotNull()).groupBy("name", "brand").count()
    votes = brand_counts.groupBy(
        "name", brand_of(col("brand"), dictionary).alias("label")
    ).agg(F.sum("count").alias("votes"))
    sort_key = when(col("label").isNotNull(), struct(-col("votes"), "label"))
    return votes.groupBy("name").agg(F.min(sort_key)["label"].alias("label"))


def fit_brand_classifier(training: DataFrame) -> Model:
    """Fit a decision list (Yarowsky, 1994) that adds ``predicted_brand`` to distinct titles.

    Each token maps to its most frequent brand, and the title's most reliable token determines the
    prediction. A product line therefore outweighs a competitor's name in "better than ...", and
    common tokens do not mask rare brands. Titles with no matching rule fall back to the most common
    brand. The rules remain a distributed table, so vocabulary size is not limited.
    """
    title_count = col("count")
    top_brand = F.min(struct(-title_count, "label"))["label"].alias("brand")
    rules = (
        training.select(explode(title_tokens()).alias("word"), "label")
        .groupBy("word", "label")
        .count()
        .groupBy("word")
        .agg(
            (F.max(title_count) / (F.sum(title_count) + 1)).alias("reliability"),
            top_brand,
        )
        .filter(col("reliability") >= 0.5)
        .select("word", struct("reliability", "brand").alias("rule"))
    )
    fallback_brand = training.groupBy("label").count().agg(top_brand).scalar()

    def predict(titles: DataFrame) -> DataFrame:
        tokens = titles.withColumn("word", explode_outer(title_tokens()))
        predictions = (
            salted_lookup(tokens, rules, ["word"], "left")
            .groupBy(*titles.columns)
            .agg(F.max("rule")["brand"].alias("predicted_brand"))
        )
        return predictions.withColumn(
            "predicted_brand", coalesce("predicted_brand", fallback_brand)
        )

    return predict


def laptop_labels(labels: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the majority manual label per distinct title in either table; null if none or tied."""
    vote = when(col("is_laptop"), 1).when(~col("is_laptop"), -1)
    margin = nullif(F.sum(vote), lit(0))
    return (
        labels.select("name", "is_laptop")
        .unionByName(raw.select("name"), allowMissingColumns=True)
        .filter(col("name").isNotNull())
        .groupBy("name")
        .agg((margin > 0).alias("label"))
    )


def fit_accessory_classifier(training: DataFrame) -> Model:
    """Fit a classifier that adds ``laptop_score`` and ``predicted_laptop``.

    Unlike the noise term filter, the model weighs all tokens together, so "SSD" alongside a
    processor and a memory size does not cause a laptop to be classified as an accessory.
    """
    encode = fit_encoder(training, title_tokens())
    is_laptop = col("label")
    score = fit_binary_classifier(
        training, is_laptop, encode, "laptop_score", caution=2, alike="name"
    )
    return lambda titles: score(titles).withColumn(
        "predicted_laptop", col("laptop_score") >= 0.5
    )
