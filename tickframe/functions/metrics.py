"""Aggregate expressions for forecast errors and correlation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickframe.functions.columns import col


def error_metric_aggs(y: str | Column, p: str | Column, with_mse: bool = False) -> list[Column]:
    """n, rmse, mae, mape, smape, n_mape, n_smape (and mse) of p against y.

    Call inside ``agg`` over rows where both are present. MAPE skips y = 0 and
    sMAPE skips |y| + |p| = 0; the rows used are reported beside them.
    """
    y, p = col(y), col(p)
    err = y - p
    mape_ok = y != 0
    smape_den = F.abs(y) + F.abs(p)
    smape_ok = smape_den > 0
    out = [
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.avg(F.when(mape_ok, F.abs(err / y))) * 100.0).alias("mape"),
        (F.avg(F.when(smape_ok, 2.0 * F.abs(p - y) / smape_den)) * 100.0).alias("smape"),
        F.count_if(mape_ok).alias("n_mape"),
        F.count_if(smape_ok).alias("n_smape"),
    ]
    if with_mse:
        out.append(F.avg(err * err).alias("mse"))
    return out


def pearson_r_aggs(a: str | Column, b: str | Column) -> list[Column]:
    """n and pairwise-complete Pearson r of a and b.

    r is NULL when fewer than two rows have both values or either column is
    constant over them (zero sum of squares).
    """
    a, b = col(a), col(b)
    n = F.regr_count(b, a)
    sxx = F.regr_sxx(b, a)
    syy = F.regr_syy(b, a)
    sxy = F.regr_sxy(b, a)
    # Rounding can push |r| a hair past 1, so it is clamped.
    raw = sxy / F.sqrt(sxx * syy)
    r = F.when((n >= 2) & (sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    return [n.alias("n"), r.alias("r")]
