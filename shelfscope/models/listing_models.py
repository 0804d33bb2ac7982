"""Price and sales traction models. Both take enriched listings as input."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    exp,
    lit,
    log,
    nullif,
    stddev_pop,
)

from shelfscope.functions.categories import has_high_traction
from shelfscope.functions.numbers import clip
from shelfscope.models import sharded
from shelfscope.models.features import (
    MAX_STEPS,
    Model,
    category_tokens,
    fit_encoder,
    fit_binary_classifier,
    is_wide,
    number_tokens,
    warn_if_not_converged,
    title_tokens,
)
from shelfscope.rules import DEFAULT_RULES
from shelfscope.sources.scratch import cached


def _rating_tokens() -> Column:
    return number_tokens("rating", nullif(col("rating"), lit(0.0)), 0.25)


def _fit_ridge(examples: DataFrame, rows: int, caution: float) -> tuple[Model, int]:
    """Fit a ridge regression on ``label``, with ``caution`` as the L2 penalty.

    Return a model that adds ``prediction`` to encoded rows, and the number of iterations.
    """
    if is_wide(examples):
        # MLlib divides the penalty by the label stddev. Match it so both paths fit the same model.
        mean, stddev = examples.agg(avg("label"), stddev_pop("label")).first()
        objective = sharded.least_squares(mean, caution / (stddev or 1))
        score, steps = sharded.fit_linear_model(
            examples, rows, "name", objective, MAX_STEPS
        )
        return lambda encoded: encoded.withColumn("prediction", score), steps

    estimator = LinearRegression(
        solver="l-bfgs",
        regParam=caution / rows,
        standardization=False,
        maxIter=MAX_STEPS,
        tol=1e-3,
    )
    with cached(examples.select("features", "label")) as cached_examples:
        model = estimator.fit(cached_examples)
    return model.transform, model.summary.totalIterations


def fit_price_model(training: DataFrame) -> Model:
    """Fit a model that adds ``predicted_price`` from title words, brand, rating and demand.

    This is a hedonic ridge regression on log price with one weight per word; prices must be
    positive. Predictions are clipped to the training price range. With no training rows, the
    model predicts the minimum plausible price.
    """
    min_price, max_price, num_rows = training.agg(
        F.min("price"), F.max("price"), count("*")
    ).first()
    if min_price == max_price:
        constant_price = lit(min_price or DEFAULT_RULES.price_min)
        return lambda listings: listings.withColumn("predicted_price", constant_price)

    tokens = concat(
        title_tokens(), category_tokens("brand", "demand_level"), _rating_tokens()
    )
    encode = fit_encoder(training, tokens)
    examples = encode(training).withColumn("label", log("price"))
    add_prediction, steps = _fit_ridge(examples, num_rows, caution=2)
    warn_if_not_converged("The price model", steps)

    def predict(listings: DataFrame) -> DataFrame:
        price = clip(exp("prediction"), min_price, max_price).alias("predicted_price")
        return add_prediction(encode(listings)).select(*listings.columns, price)

    return predict


def fit_traction_model(training: DataFrame) -> Model:
    """Fit a model that adds the ``probability`` of high traction to listings with a positive price.

    The features are price, discount, rating, brand and seller.
    """
    tokens = concat(
        category_tokens("brand", "seller"),
        number_tokens("price", log("price"), 0.2),
        number_tokens("discount", nullif(col("discount_pct"), lit(0.0)), 10),
        _rating_tokens(),
    )
    encode = fit_encoder(training, tokens)
    label = has_high_traction(col("sales_estimate"))
    return fit_binary_classifier(
        training, label, encode, "probability", caution=5, alike="seller"
    )
