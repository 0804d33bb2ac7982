"""Margin-maximising price recommendations based on each advert's estimated price elasticity.

Daily unit sales are modelled as ``rate * price ** sensitivity``. The rate absorbs an advert's
fixed effects, so its sensitivity (elasticity) is estimated only from its own price changes. Noisy
estimates are shrunk towards adverts with the same brand, rating and demand, and every estimate has
a standard error. A price change is recommended only if the sensitivity is significantly negative
and its whole confidence interval implies the same direction; otherwise the price is held. Prices
were not randomised, so ``backtest`` evaluates the recommendations against later sales.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    max_by,
    nvl,
    struct,
    try_divide,
    var_pop,
    when,
)

from shelfscope.functions.categories import DEMAND_LEVELS, has_high_traction
from shelfscope.functions.numbers import clip, parse_rating, sales_estimate
from shelfscope.functions.words import brand_of, brand_or_unknown, brand_text
from shelfscope.operators.overview import TOP_RATING
from shelfscope.rules import BrandDictionary
from shelfscope.scaling.groups import broadcast_or_salted_join
from shelfscope.sources.scratch import materialize_to_scratch

# Adverts that share these columns have similar sensitivities. Ordered from coarsest to finest.
_TIER_KEY = ("brand", "top_rated", "high_traction")

# Scale of the weakly informative, zero-mean prior on the market-wide sensitivity.
_WEAK_PRIOR_SCALE = 10.0


@dataclass(frozen=True)
class PricingConfig:
    """Confidence threshold, price limits and prior scales for price recommendations.

    Attributes:
        errors: the half-width of the confidence interval, in standard errors.
        max_step: the fraction by which a price may go beyond the advert's observed price range.
        group_spread: the standard deviation of a group's sensitivity around its parent group's.
        advert_spread: the standard deviation of an advert's sensitivity around its group's.
    """

    errors: float = 1.64
    max_step: float = 0.05
    group_spread: float = 0.7
    advert_spread: float = 0.5


DEFAULT_PRICING_CONFIG = PricingConfig()


def _get_latest_attributes(
    sightings: DataFrame, dictionary: BrandDictionary
) -> DataFrame:
    """Return each advert's latest non-null brand, rating and price, and its maximum sales."""
    label = col("sales_bucket")
    parsed = sightings.withColumns(
        {
            "brand": brand_of(brand_text(), dictionary),
            "rating": parse_rating(col("reviews_rating_number")),
            # A card with a single label repeats its rating here, so don't parse it as sales.
            "sales": when(parse_rating(label).isNull(), sales_estimate(label)),
        }
    )

    def latest_non_null(column: str) -> Column:
        return max_by(column, when(isnotnull(column), struct("crawled_at", "line_id")))

    return parsed.groupBy("item").agg(
        *(latest_non_null(name).alias(name) for name in ("brand", "rating", "price")),
        F.max("sales").alias("sales"),
    )


def _aggregate_by_price(daily_sales: DataFrame) -> DataFrame:
    """Aggregate days, units and a Poisson dispersion statistic per advert and price."""
    units = col("units").cast("double")
    return daily_sales.groupBy("item", "price").agg(
        count("*").alias("days"),
        F.sum(units).alias("units"),
        try_divide(count("*") * var_pop(units), avg(units)).alias("scatter"),
        F.max("sold_on").alias("last_day"),
        max_by("unit_cost", "sold_on").alias("unit_cost"),
    )


def _newton_step(sum_fn: Callable[[Column], Column]) -> tuple[Column, Column]:
    """Take one Newton step of an advert's Poisson regression, starting from ``guess``.

    ``sum_fn`` sums over the advert's rows. Return the sensitivity and its Fisher information
    (inverse variance). The information is zero if the advert has no price changes or no sales.
    """
    units, days, guess = map(col, ("units", "days", "guess"))
    log_price = log(col("price") / 1000)
    expected = days * exp(guess * log_price)

    def weighted_mean(value: Column, weight: Column) -> Column:
        return try_divide(sum_fn(value * weight), sum_fn(weight))

    mean_log_price = weighted_mean(log_price, expected)
    variance = (
        weighted_mean(log_price * log_price, expected) - mean_log_price * mean_log_price
    )
    nonzero_variance = when(variance > 1e-9, variance)
    dispersion = greatest(
        try_divide(sum_fn(col("scatter")), sum_fn(days - 1)), lit(1.0)
    )
    sensitivity = (
        weighted_mean(guess, days)
        + (weighted_mean(log_price, units) - mean_log_price) / nonzero_variance
    )
    return nvl(sensitivity, lit(0.0)), nvl(
        sum_fn(units) * nonzero_variance / dispersion, lit(0.0)
    )


def _fit_advert_sensitivities(
    price_levels: DataFrame, market_sensitivity: float
) -> DataFrame:
    """Return each advert's prices, its unpooled sensitivity (``own``) and its ``information``.

    Takes two Newton steps. The first starts from the market sensitivity, and its result is shrunk
    back towards that value according to the advert's information to initialise the second.
    """
    sensitivity, information = _newton_step(
        lambda value: F.sum(value).over(Window.partitionBy("item"))
    )
    shrunk_estimate = (information * sensitivity + market_sensitivity) / (
        information + 1
    )
    initialised = price_levels.withColumn("guess", lit(market_sensitivity)).withColumn(
        "guess", clip(shrunk_estimate, -_WEAK_PRIOR_SCALE, _WEAK_PRIOR_SCALE)
    )
    sensitivity, information = _newton_step(F.sum)
    return initialised.groupBy("item").agg(
        max_by("price", "last_day").alias("current_price"),
        max_by("unit_cost", "last_day").alias("unit_cost"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
        (F.sum("units") / F.sum("days")).alias("daily_sales"),
        sensitivity.alias("own"),
        information.alias("information"),
    )


def _pooled_aggregates(config: PricingConfig) -> list[Column]:
    """Build pooled sums with random-effects weights, so a best-seller cannot dominate its group."""
    information = col("information")
    weight = information / (1 + information * config.advert_spread**2)
    return [F.sum(weight).alias("weight"), F.sum(weight * col("own")).alias("weighted")]


def _estimate_tier_priors(adverts: DataFrame, config: PricingConfig) -> DataFrame:
    """Estimate the prior mean and precision of an advert's sensitivity for each tier."""
    tiers = adverts.groupBy(*_TIER_KEY).agg(*_pooled_aggregates(config))
    tiers = tiers.withColumns(
        {"prior": lit(0.0), "precision": lit(_WEAK_PRIOR_SCALE**-2)}
    )
    for depth in range(len(_TIER_KEY) + 1):
        window = Window.partitionBy(*_TIER_KEY[:depth])
        precision = col("precision")
        total_precision = F.sum("weight").over(window) + precision
        stddev = config.group_spread if depth < len(_TIER_KEY) else config.advert_spread
        tiers = tiers.withColumns(
            {
                "prior": (F.sum("weighted").over(window) + precision * col("prior"))
                / total_precision,
                "precision": 1 / (1 / total_precision + stddev**2),
            }
        )
    return tiers.select(*_TIER_KEY, "prior", "precision")


def _estimate_sensitivities(
    sightings: DataFrame,
    daily_sales: DataFrame,
    dictionary: BrandDictionary,
    config: PricingConfig,
) -> DataFrame:
    price_levels = materialize_to_scratch(_aggregate_by_price(daily_sales))
    total_weight, weighted_sum = (
        _fit_advert_sensitivities(price_levels, 0.0)
        .agg(*_pooled_aggregates(config))
        .first()
    )
    market_sensitivity = (weighted_sum or 0.0) / (
        (total_weight or 0.0) + _WEAK_PRIOR_SCALE**-2
    )
    estimates = _fit_advert_sensitivities(
        price_levels, min(max(market_sensitivity, -_WEAK_PRIOR_SCALE), 0.0)
    )

    joined = _get_latest_attributes(sightings, dictionary).join(
        estimates, "item", "full"
    )
    filled = joined.fillna(0, ["rating", "sales", "own", "information"])
    price_columns = ("current_price", "lowest_price", "highest_price")
    adverts = materialize_to_scratch(
        filled.withColumns(
            {
                "brand": brand_or_unknown(col("brand")),
                "rating": clip(col("rating"), 0.0, 5.0),
                "demand_level": DEMAND_LEVELS.label_for(col("sales")),
                "top_rated": col("rating") >= TOP_RATING,
                "high_traction": has_high_traction(col("sales")),
                **{name: coalesce(name, "price") for name in price_columns},
            }
        )
    )
    information = col("information")
    precision = col("precision")
    posterior_mean = (information * col("own") + precision * col("prior")) / (
        information + precision
    )
    return broadcast_or_salted_join(
        adverts,
        materialize_to_scratch(_estimate_tier_priors(adverts, config)),
        _TIER_KEY,
    ).select(
        *(
            "item",
            "brand",
            "rating",
            "demand_level",
            *price_columns,
            "unit_cost",
            "daily_sales",
        ),
        posterior_mean.alias("price_sensitivity"),
        F.pow(information + precision, -0.5).alias("standard_error"),
    )


def recommend_prices(
    sightings: DataFrame,
    daily_sales: DataFrame,
    dictionary: BrandDictionary,
    config: PricingConfig = DEFAULT_PRICING_CONFIG,
) -> DataFrame:
    """Recommend a price for each advert that was crawled or has reported sales.

    Args:
        sightings: the crawled advert cards, which provide brand, rating and demand.
        daily_sales: the adverts' sales, as returned by ``sales_days``.
        dictionary: the brand keywords.
        config: the confidence threshold and limits for a price change.

    Returns:
        The advert's attributes; its ``price_sensitivity`` with a ``standard_error``; the
        ``advised_price`` and the ``action``; the recommendation's ``basis``, one of "evidence",
        "near_best", "thin_evidence" or "no_sales"; whether the price was ``clamped`` to the
        allowed range; and the expected ``daily_margin_gain``.
    """
    estimate = col("price_sensitivity")
    ci_half_width = config.errors * col("standard_error")
    current, advised, cost = map(col, ("current_price", "advised_price", "unit_cost"))
    floor = col("lowest_price") * (1 - config.max_step)
    ceiling = col("highest_price") * (1 + config.max_step)

    def optimal_price(sensitivity: Column) -> Column:
        optimum = try_divide(cost * sensitivity, 1 + sensitivity)
        return when(sensitivity < -1, optimum).otherwise(float("inf"))

    basis = (
        when(~(col("daily_sales") > 0).eqNullSafe(True), "no_sales")
        .when(estimate + ci_half_width >= 0, "thin_evidence")
        .when(
            current.between(
                optimal_price(estimate - ci_half_width),
                optimal_price(estimate + ci_half_width),
            ),
            "near_best",
        )
        .otherwise("evidence")
    )
    target = when(col("basis") == "evidence", optimal_price(estimate)).otherwise(
        current
    )
    action = (
        when(advised > current, "raise")
        .when(advised < current, "lower")
        .otherwise("hold")
    )
    gain = F.pow(advised / current, estimate) * (advised - cost) - (current - cost)
    clamped_price = F.round(greatest(floor, least(ceiling, target)), 2)
    return (
        _estimate_sensitivities(sightings, daily_sales, dictionary, config)
        .withColumn("basis", basis)
        .withColumn(
            "advised_price", when(target == current, current).otherwise(clamped_price)
        )
        .withColumns(
            {
                "action": action,
                "clamped": ~target.between(floor, ceiling),
                "daily_margin_gain": coalesce(col("daily_sales") * gain, lit(0.0)),
            }
        )
    )


def backtest(
    sightings: DataFrame,
    daily_sales: DataFrame,
    dictionary: BrandDictionary,
    cutoff_date: date,
    config: PricingConfig = DEFAULT_PRICING_CONFIG,
) -> DataFrame:
    """Recommend prices from data before ``cutoff_date`` and evaluate them on later price changes.

    Only adverts with holdout sales at both their last known price and another price are included.
    The baseline is the holdout days at the known price, so noise in the training period does not
    bias the comparison.

    Returns:
        Per recommended ``action`` and actual ``move``: the ``units`` sold at the other prices,
        the predicted and baseline units, and the actual and baseline margins.
    """
    training_sightings = sightings.filter(col("crawled_at").cast("date") < cutoff_date)
    recommendations = recommend_prices(
        training_sightings,
        daily_sales.filter(col("sold_on") < cutoff_date),
        dictionary,
        config,
    )
    holdout = _aggregate_by_price(daily_sales.filter(col("sold_on") >= cutoff_date))
    price, base_price, cost = map(col, ("price", "current_price", "unit_cost"))
    baseline_rate = F.max(when(price == base_price, col("units") / col("days")))
    comparison = holdout.join(recommendations.drop("unit_cost"), "item").withColumn(
        "baseline", baseline_rate.over(Window.partitionBy("item")) * col("days")
    )
    baseline = col("baseline")
    move = when(price > base_price, "raised").otherwise("lowered")
    return (
        comparison.filter((price != base_price) & baseline.isNotNull())
        .groupBy("action", move.alias("move"))
        .agg(
            count_distinct("item").alias("adverts"),
            F.sum("units").alias("units"),
            F.sum(baseline * F.pow(price / base_price, "price_sensitivity")).alias(
                "predicted_units"
            ),
            F.sum(baseline).alias("baseline_units"),
            F.sum(col("units") * (price - cost)).alias("margin"),
            F.sum(baseline * (base_price - cost)).alias("baseline_margin"),
        )
    )
