"""Feature encoding and logistic regression shared by several models."""

import logging
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    explode,
    floor,
    lit,
)

from shelfscope.functions.words import extract_words
from shelfscope.models import sharded
from shelfscope.sources.scratch import cached

# A fitted model: adds a prediction column to any DataFrame that has its input columns.
Model = Callable[[DataFrame], DataFrame]

# Training normally stops at the convergence tolerance. Reaching this iteration cap logs a warning.
MAX_STEPS = 1000

# Allocate enough hash buckets to keep collisions rare. Collisions increase once the cap is reached.
_SLOTS_PER_TOKEN = 8
_MAX_SLOT_BITS = 22

# MLlib collects eight bytes per feature on every iteration. Wider models use sharded training.
MAX_GATHERED_SLOTS = 1 << 17

log = logging.getLogger(__name__)


def warn_if_not_converged(model_name: str, steps: int) -> None:
    """Log a warning if training reached ``MAX_STEPS`` instead of converging."""
    if steps >= MAX_STEPS:
        log.warning("%s did not converge in %d steps", model_name, steps)


def title_tokens() -> Column:
    """Return the distinct words of ``name``, or an empty array if it is null."""
    return array_distinct(extract_words(coalesce("name", lit(""))))


def category_tokens(*columns: str) -> Column:
    """Build one token per column, such as "brand=Dell". Null is treated as its own category."""
    return array(*(concat_ws("=", lit(column), col(column)) for column in columns))


def number_tokens(name: str, value: Column, bin_width: float) -> Column:
    """Bin a number into a fine and a coarse token, so that nearby values share features."""
    bins = (
        concat_ws("=", lit(f"{name}/{n}"), floor(value / bin_width / n)) for n in (1, 3)
    )
    return array(*bins)


def fit_encoder(training: DataFrame, tokens: Column) -> Model:
    """Fit an encoder that hashes tokens into a sparse binary ``features`` vector.

    No tokens are dropped or collected to the driver. Only the number of features is fitted.
    """
    exploded = training.select(explode(tokens).alias("token"))
    target_buckets = (
        _SLOTS_PER_TOKEN * exploded.agg(approx_count_distinct("token")).first()[0]
    )
    num_features = 1 << min(target_buckets.bit_length(), _MAX_SLOT_BITS)
    hasher = HashingTF(
        numFeatures=num_features, binary=True, inputCol="_tokens", outputCol="features"
    )
    return lambda df: hasher.transform(df.withColumn("_tokens", tokens)).drop("_tokens")


def is_wide(examples: DataFrame) -> bool:
    """Return whether ``features`` is too wide to collect the gradient on every iteration."""
    return sharded.get_num_features(examples) > MAX_GATHERED_SLOTS


def fit_binary_classifier(
    training: DataFrame,
    label: Column,
    encode: Model,
    output: str,
    caution: float,
    alike: str,
) -> Model:
    """Fit a logistic regression that adds ``output``, the probability that ``label`` is true.

    ``caution`` is the L2 penalty on each weight. It shrinks the weights of rare tokens, with less
    effect the more rows a token appears in. ``alike`` names the column that most rare tokens come
    from. Unless both classes are present, the model predicts the observed positive rate for every
    row, or 0.5 if there are no labels.
    """
    labelled = training.withColumn("label", label.cast("double"))
    num_rows, positive_rate = labelled.agg(count("*"), avg("label")).first()
    if positive_rate in (None, 0.0, 1.0):
        return lambda df: df.withColumn(
            output, lit(0.5 if positive_rate is None else positive_rate)
        )

    encoded = encode(labelled)
    if is_wide(encoded):
        objective = sharded.logistic(positive_rate, caution)
        score, steps = sharded.fit_linear_model(
            encoded, num_rows, alike, objective, MAX_STEPS
        )
        warn_if_not_converged(f"The model of {output}", steps)
        probability = (1 / (1 + exp(-score))).alias(output)
        return lambda df: encode(df).select(*df.columns, probability)

    estimator = LogisticRegression(
        regParam=caution / num_rows,
        standardization=False,
        maxIter=MAX_STEPS,
        tol=1e-4,
        predictionCol="",
        rawPredictionCol="",
    )
    with cached(encoded.select("features", "label")) as examples:
        model = estimator.fit(examples).setProbabilityCol("_chances")
    warn_if_not_converged(f"The model of {output}", model.summary.totalIterations)

    def predict(df: DataFrame) -> DataFrame:
        positive_probability = vector_to_array(col("_chances"))[1]
        return model.transform(encode(df)).select(
            *df.columns, positive_probability.alias(output)
        )

    return predict
