"""Predict a computer's unit price from its specs."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import start_of_day
from spendlens.functions.money import ratio
from spendlens.functions.sheets import gigabytes
from spendlens.models.features import (
    EFFECT,
    TABLED,
    TRAITS,
    tabled_traits,
    trait_encoder,
    traits,
    with_tabled_effect,
)
from spendlens.operators.filters import having
from spendlens.storage import checkpoint

MAX_REGRESSION_FEATURES = 1_000
RIDGE_PENALTY = 0.002
BACKFIT_ITERATIONS = 3

# Log prices are quantised to this step so that the solver's floating-point sums are exact in any order.
# The mean rounding error is added back to the predictions.
_LOG_STEP = 2**-10

# The range of a positive decimal(18,4).
_LOWEST_PRICE, _HIGHEST_PRICE = 1e-4, 1e14

_INPUT_COLUMNS = (
    "category",
    "product_brand",
    "purchase_type",
    "spec_processor",
    "spec_ram",
    "spec_storage",
    "order_year",
)


def _words(prefix: str, column_name: str) -> Column:
    words = F.regexp_extract_all(
        F.coalesce(column_name, F.lit("")), F.lit("[A-Z]+[0-9]*|[0-9]+"), 0
    )
    return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))


def _add_features(orders: DataFrame, cutoff: date) -> DataFrame:
    categorical_features = {
        "category": "category",
        "maker": "product_brand",
        "purchase": "purchase_type",
        "ram": gigabytes(F.col("spec_ram")),
        "storage": gigabytes(F.col("spec_storage")),
    }
    word_features = [
        _words(name, f"spec_{name}") for name in ("processor", "ram", "storage")
    ]
    # Clamp the yearly trend to the decade up to the cutoff, since dates outside it are usually typos.
    year_offset = F.greatest(
        F.least(F.col("order_year") - cutoff.year, F.lit(0)), F.lit(-10)
    )
    return orders.withColumns(
        {
            TRAITS: F.concat(traits(categorical_features), *word_features),
            "years": year_offset,
        }
    )


def expected_prices(
    orders: DataFrame, cutoff: date, max_features: int = MAX_REGRESSION_FEATURES
) -> DataFrame:
    """Return ``predicted_price`` for priced orders published on or after ``cutoff``, training on earlier ones.

    Fits a ridge regression on log price, so feature effects are multiplicative and mistyped prices have
    little influence. Orders with identical inputs are aggregated into one weighted row, and the normal
    equations for the ``max_features`` most frequent features are solved in a single pass. Any remaining
    features are fitted to the residuals. Predictions are null if there are no earlier orders.
    """
    priced = having(orders, "order_id", "published_date").filter(
        F.col("unit_price_pen") > 0
    )
    is_before_cutoff = F.col("published_date") < start_of_day(cutoff)
    log_price = F.avg(F.log("unit_price_pen").cast("decimal(11,9)")).alias("log_price")
    aggregated = (
        priced.filter(is_before_cutoff)
        .groupBy(*_INPUT_COLUMNS)
        .agg(log_price, F.count("*").alias("orders"))
    )
    label = (F.round(F.col("log_price") / _LOG_STEP) * _LOG_STEP).alias("label")
    training = checkpoint(
        _add_features(aggregated, cutoff).select(
            TRAITS, "years", "log_price", label, "orders"
        )
    )
    to_predict = priced.filter(~is_before_cutoff)

    encoder = trait_encoder(training, "orders", max_features, "encoded")
    if encoder is None:
        return to_predict.select(
            "order_id",
            "unit_price_pen",
            F.lit(None).cast("double").alias("predicted_price"),
        )
    assembler = VectorAssembler(inputCols=["encoded", "years"], outputCol="features")
    regression = LinearRegression(
        weightCol="orders", solver="normal", regParam=RIDGE_PENALTY
    )
    model = regression.fit(assembler.transform(encoder.transform(training)))

    rounding_error = (F.col("log_price") - F.col("label")).cast("decimal(11,9)")
    [mean_rounding_error] = training.agg(
        ratio(F.sum(rounding_error * F.col("orders")), F.sum("orders"))
    ).first()

    def predict(df: DataFrame) -> DataFrame:
        scored = model.transform(assembler.transform(encoder.transform(df))).drop(
            "encoded", "features"
        )
        return scored.withColumns(
            {
                "prediction": F.col("prediction") + mean_rounding_error,
                TABLED: tabled_traits(encoder),
            }
        )

    scored, log_price = predict(_add_features(to_predict, cutoff)), F.col("prediction")
    if len(encoder.vocabulary) == max_features:
        scored = with_tabled_effect(scored, _backfit_feature_effects(predict(training)))
        log_price += F.col("effect")
    price = F.round(F.exp(log_price), 2)
    price = F.least(F.greatest(price, F.lit(_LOWEST_PRICE)), F.lit(_HIGHEST_PRICE))
    return scored.select("order_id", "unit_price_pen", price.alias("predicted_price"))


def _backfit_feature_effects(training: DataFrame) -> DataFrame:
    """Backfit an ``effect`` for out-of-vocabulary features, splitting each row's residual evenly among them per iteration."""
    examples = checkpoint(
        training.filter(F.size(TABLED) > 0).select(
            TABLED, "orders", "log_price", "prediction"
        )
    )
    residual_share = (
        (F.col("log_price") - F.col("prediction") - F.col("effect")) / F.size(TABLED)
    ).cast(EFFECT)
    update = (
        ratio(F.sum(residual_share * F.col("orders")), F.sum("orders"))
        .cast(EFFECT)
        .alias("effect")
    )
    effects = examples.sparkSession.createDataFrame(
        [], f"trait string, effect {EFFECT}"
    )
    for _ in range(BACKFIT_ITERATIONS):
        updates = (
            with_tabled_effect(examples, effects)
            .withColumn("trait", F.explode(TABLED))
            .groupBy("trait")
            .agg(update)
        )
        effects = checkpoint(
            effects.union(updates)
            .groupBy("trait")
            .agg(F.sum("effect").cast(EFFECT).alias("effect"))
        )
    return effects
