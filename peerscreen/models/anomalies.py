"""Anomaly detection for payloads with inconsistent values, such as a price in cents or a yield multiplied by 100.

Price, market cap, earnings, P/E, yield and dividend are related multiplicatively, so their logarithms
lie close to a few hyperplanes. A multivariate Gaussian over the logarithms learns these relationships
from the data. Each feature of a payload is then compared with the value predicted from its other
features. An error that the provider propagated to all derived values leaves them consistent, so each
feature is also compared with its market-wide distribution.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    get,
    lit,
    log,
    pandas_udf,
    struct,
    when,
)

from peerscreen.operators.lookups import (
    DIVIDEND_RATE,
    PRICE,
    get_usable_lookups,
    latest_per_ticker,
)
from peerscreen.runtime import materialize
from peerscreen.scaling.projection import with_column_once

FEATURES = ("price", "market_cap", "eps", "pe", "dividend_yield", "dividend_rate")

# Values are rounded and have different as-of dates, so each may be off by 10% without being an error.
TOLERANCE = 0.1

_N_FEATURES = len(FEATURES)
_N_REFITS = 2
_EM_STEPS = 100


def score_payloads(feed: DataFrame, threshold: float = 4.5) -> DataFrame:
    """Score every usable lookup by its most anomalous feature, in standard deviations.

    ``suspect`` names that feature, with its ``observed`` and ``expected`` values. For scores above
    ``threshold``, ``fault`` is ``extreme`` if the value is a market-wide outlier. If it deviates from what
    the other features predict, ``fault`` is ``wrong_unit`` when it is off by roughly a power of ten (100 or
    more), and ``inconsistent`` otherwise. The model is trained on one lookup per ticker, so that frequently
    fetched tickers cannot bias it, and is then refitted without the lookups it flags as anomalies.
    """
    lookups = get_usable_lookups(feed, PRICE | DIVIDEND_RATE).select(
        "fetch_id", "ticker", "fetched_at", *FEATURES
    )
    lookups = _with_log_features(materialize(lookups.distinct()))
    training = materialize(latest_per_ticker(lookups))
    model = _Gaussian.fit(training)
    for _ in range(_N_REFITS):
        model = _Gaussian.fit(
            model.with_worst(training).where(col("worst.score") <= threshold)
        )

    score = col("worst.score")
    observed = get(array(*FEATURES), "worst.figure")
    log10_error = F.abs("worst.excess") / float(np.log(10))
    is_unit_error = (log10_error > 1.75) & (
        F.abs(log10_error - F.round(log10_error)) < 0.25
    )
    kind = (
        when(col("worst.against_market"), "extreme")
        .when(is_unit_error, "wrong_unit")
        .otherwise("inconsistent")
    )
    fault = when(score > threshold, kind)
    return model.with_worst(lookups).select(
        "fetch_id",
        "ticker",
        "fetched_at",
        score.alias("anomaly_score"),
        fault.isNotNull().alias("is_anomaly"),
        fault.alias("fault"),
        get(lit(list(FEATURES)), "worst.figure").alias("suspect"),
        observed.alias("observed"),
        (observed * exp(-col("worst.excess"))).alias("expected"),
    )


def _with_log_features(lookups: DataFrame) -> DataFrame:
    """Add the log features ``x0`` to ``x5`` (null unless the value is positive) and their presence bitmask."""
    log_features = {f"x{i}": log(feature) for i, feature in enumerate(FEATURES)}
    mask_sql = " + ".join(f"if(x{i} IS NULL, 0, {1 << i})" for i in range(_N_FEATURES))
    return lookups.withColumns(log_features).withColumn("pattern", expr(mask_sql))


@dataclass(frozen=True)
class _Gaussian:
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame) -> _Gaussian:
        """Fit by EM on sufficient statistics: moments summed in Spark for each of the 64 missingness patterns."""
        terms = [*(f"coalesce(x{i}, 0d)" for i in range(_N_FEATURES)), "1d"]
        sums = [
            f"sum({terms[i]} * {terms[j]})"
            for i, j in zip(*np.triu_indices(_N_FEATURES + 1))
        ]
        moment_rows = (
            df.groupBy("pattern")
            .agg(expr(f"array({', '.join(sums)})").alias("moments"))
            .collect()
        )
        moments = {
            row["pattern"]: _to_symmetric_matrix(row["moments"]) for row in moment_rows
        }
        model = cls(np.zeros(_N_FEATURES), np.eye(_N_FEATURES))
        if moments:
            counts = sum(
                _decode_presence_mask(pattern) * m[-1, -1]
                for pattern, m in moments.items()
            )
            model = cls(
                sum(m[-1, :-1] for m in moments.values()) / np.maximum(counts, 1),
                np.eye(_N_FEATURES),
            )
            for _ in range(_EM_STEPS):
                model = model._improved(moments)
        return model

    def _improved(self, moments: dict[int, np.ndarray]) -> _Gaussian:
        """Run one EM step: impute the missing features by regression on the observed ones, then refit."""
        total = np.zeros((_N_FEATURES + 1, _N_FEATURES + 1))
        for pattern, observed in moments.items():
            missing = ~_decode_presence_mask(pattern)
            slopes = np.where(
                missing[:, None],
                self.covariance @ self._precision(pattern),
                np.eye(_N_FEATURES),
            )
            imputation = np.block(
                [
                    [slopes, (self.mean - slopes @ self.mean)[:, None]],
                    [np.zeros(_N_FEATURES), 1.0],
                ]
            )
            total += imputation @ observed @ imputation.T
            conditional_cov = (self.covariance - slopes @ self.covariance) * np.outer(
                missing, missing
            )
            total[:-1, :-1] += observed[-1, -1] * conditional_cov
        total /= total[-1, -1]
        return _Gaussian(
            total[-1, :-1], total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])
        )

    def _precision(self, pattern: int) -> np.ndarray:
        """Return the inverse covariance of the observed features, with zeros for the missing ones."""
        block = np.ix_(_decode_presence_mask(pattern), _decode_presence_mask(pattern))
        precision = np.zeros((_N_FEATURES, _N_FEATURES))
        precision[block] = np.linalg.inv(
            (self.covariance + TOLERANCE**2 * np.eye(_N_FEATURES))[block]
        )
        return precision

    def with_worst(self, df: DataFrame) -> DataFrame:
        """Add a ``worst`` struct with the most anomalous feature's index (``figure``) and log residual (``excess``)."""
        mean = self.mean
        variance = np.diag(self.covariance) + TOLERANCE**2
        precisions = np.array(
            [self._precision(pattern) for pattern in range(2**_N_FEATURES)]
        )

        @pandas_udf("against_market boolean, figure int, score double, excess double")
        def score_batch(batch: pd.DataFrame) -> pd.DataFrame:
            precision = precisions[batch.pop("pattern")]
            precision_diag = np.einsum("nii->ni", precision)
            marginal_resid = np.nan_to_num(batch.to_numpy() - mean)
            cond_resid = np.einsum("nij,nj->ni", precision, marginal_resid) / np.where(
                precision_diag > 0, precision_diag, 1
            )
            residuals = np.hstack([cond_resid, marginal_resid])
            z_scores = np.abs(
                np.hstack(
                    [
                        cond_resid * np.sqrt(precision_diag),
                        marginal_resid / np.sqrt(variance),
                    ]
                )
            )
            row = np.arange(len(batch))
            column = z_scores.argmax(axis=1)
            return pd.DataFrame(
                {
                    "against_market": column >= _N_FEATURES,
                    "figure": pd.Series(column % _N_FEATURES, dtype="Int32").where(
                        precision_diag.any(axis=1)
                    ),
                    "score": z_scores[row, column],
                    "excess": residuals[row, column],
                }
            )

        return with_column_once(
            df,
            "worst",
            score_batch(struct("pattern", *[f"x{i}" for i in range(_N_FEATURES)])),
        )


def _decode_presence_mask(pattern: int) -> np.ndarray:
    return (pattern >> np.arange(_N_FEATURES)) & 1 == 1


def _to_symmetric_matrix(upper_triangle: list[float]) -> np.ndarray:
    upper = np.zeros((_N_FEATURES + 1, _N_FEATURES + 1))
    upper[np.triu_indices(_N_FEATURES + 1)] = upper_triangle
    return upper + np.triu(upper, 1).T
