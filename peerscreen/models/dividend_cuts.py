"""Dividend cut probability model, trained on the cuts observed in the feed."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    count_if,
    lit,
    log,
    struct,
    when,
)

from peerscreen.operators.lookups import DIVIDEND_RATE, FETCH_ORDER, get_usable_lookups
from peerscreen.operators.metrics import METRICS
from peerscreen.runtime import materialize_with_aggregate
from peerscreen.scaling.ordering import first_row_per_group


def build_dividend_outcomes(feed: DataFrame) -> DataFrame:
    """Return the earliest metrics and a ``was_cut`` label for each ticker with at least two dividend observations."""
    observations = (
        get_usable_lookups(feed, DIVIDEND_RATE)
        .filter(F.col("dividend_rate").isNotNull())
        .drop("received_at")
    )
    latest = F.max(struct(*FETCH_ORDER, "dividend_rate")).alias("last")
    tickers = first_row_per_group(observations, ["ticker"], FETCH_ORDER, latest).filter(
        "last.fetch_id != fetch_id"
    )
    was_cut = F.col("last.dividend_rate") < F.col("dividend_rate")
    return tickers.select(
        "ticker",
        F.col("fetch_id").alias("first_fetch_id"),
        was_cut.alias("was_cut"),
        *METRICS,
    )


def predict_cuts(outcomes: DataFrame, held_out: Column) -> DataFrame:
    """Predict each ticker's ``cut_probability`` with a logistic regression trained on the rows not ``held_out``.

    Metrics are log-transformed so that the model can represent their products, such as the payout
    ratio (yield times P/E). Missing values are mean-imputed and flagged with an indicator feature.
    """
    log_features = {m: asinh(m) if m == "eps" else log(m) for m in METRICS}
    is_training = ~F.col("held_out")
    df, stats = materialize_with_aggregate(
        outcomes.withColumn("held_out", held_out),
        struct(
            count_if(is_training).alias("n"),
            count_if(is_training & F.col("was_cut")).alias("n_cut"),
            *[
                coalesce(avg(when(is_training, col)), lit(0.0)).alias(m)
                for m, col in log_features.items()
            ],
        ),
    )
    if 0 < stats["n_cut"] < stats["n"]:
        centred = [
            coalesce(col - stats[metric], lit(0.0))
            for metric, col in log_features.items()
        ]
        features = [
            *centred,
            *[col.isNull().cast("double") for col in log_features.values()],
        ]
        df = df.withColumn("features", array_to_vector(array(*features)))
        training = df.filter(is_training).withColumn(
            "label", F.col("was_cut").cast("double")
        )
        df = LogisticRegression(regParam=0.001, tol=1e-4).fit(training).transform(df)
        probability = vector_to_array("probability")[1]
    else:
        probability = lit((stats["n_cut"] + 1) / (stats["n"] + 2))
    return df.select(
        "ticker",
        "first_fetch_id",
        "held_out",
        "was_cut",
        probability.alias("cut_probability"),
    )
