"""Fair P/E estimation from a company's industry, market cap and price-to-book ratio."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    lit,
    log,
    struct,
    when,
)

from peerscreen.runtime import materialize, materialize_with_aggregate
from peerscreen.scaling.joins import join_lookup

_PREDICTORS = ("market_cap", "price_to_book")


def fair_pe(metrics: DataFrame) -> DataFrame:
    """Fit log P/E by least squares, with industry fixed effects and shared slopes on two log predictors.

    By the Frisch-Waugh-Lovell theorem, the slopes follow from the within-industry covariances, and
    each intercept from its industry's means. One aggregation and a 2 x 2 system therefore give the
    exact fit for any number of industries.
    """
    valid_metrics = metrics.filter(
        "industry IS NOT NULL AND pe > 0 AND market_cap > 0 AND price_to_book > 0"
    )
    companies = materialize(
        valid_metrics.select("row_ord", "ticker", "industry", "pe", *_PREDICTORS)
    )
    variables = (*_PREDICTORS, "pe")
    cross_products = [_centred_product(a, b) for a in _PREDICTORS for b in variables]
    industry_stats, totals = materialize_with_aggregate(
        companies.groupBy("industry").agg(
            struct(*[avg(log(name)).alias(name) for name in variables]).alias("mean"),
            array(*cross_products).alias("products"),
        ),
        array(
            *[
                coalesce(F.sum(col("products")[i]), lit(0.0))
                for i in range(len(cross_products))
            ]
        ),
    )
    slopes = _solve_normal_equations(np.reshape(totals, (len(_PREDICTORS), -1)))
    adjustments = [
        (log(name) - col(f"mean.{name}")) * slope
        for name, slope in zip(_PREDICTORS, slopes)
    ]
    fitted_pe = exp(sum(adjustments, col("mean.pe")))
    return join_lookup(companies, industry_stats, ["industry"]).select(
        "row_ord",
        "ticker",
        "industry",
        "pe",
        fitted_pe.alias("fair_pe"),
        (col("pe") / fitted_pe).alias("pe_to_fair"),
    )


def _centred_product(a: str, b: str) -> Column:
    """Return an aggregate that sums the mean-centred cross products of the logs of two columns.

    It must be exactly 0 for a constant column, or rounding noise would be fitted with a huge slope.
    """
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return when(both_vary, covar_pop(log(a), log(b)) * count("*")).otherwise(0.0)


def _solve_normal_equations(equations: np.ndarray) -> list[float]:
    """Solve the normal equations with a pseudoinverse, which handles constant or collinear predictors."""
    gram, target = equations[:, :-1], equations[:, -1]
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1.0
    return (
        np.linalg.pinv(gram / np.outer(scale, scale), rcond=1e-12)
        @ (target / scale)
        / scale
    ).tolist()
