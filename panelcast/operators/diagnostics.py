"""Residual diagnostics: histograms, normal probability plots and ranges.

These are the tables behind the usual regression charts, computed for every
series at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import normal_quantile

N_BINS = 30


def residual_histogram(residuals: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Equal-width residual bins per (ticker, analysis), empty bins included.

    Bins span [min, max] (widened by 0.5 each way when they are equal) and
    are half-open except the last.  Counts are a grouped aggregate; the full
    bin grid comes from ``sequence`` on the one-row-per-group bounds table,
    so no cross join is needed to keep empty bins.
    """
    keys = ["ticker", "analysis"]
    bounds = residuals.groupBy(*keys).agg(F.min("residual").alias("lo0"), F.max("residual").alias("hi0"))
    bounds = bounds.select(
        *keys,
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(float(n_bins))
    raw = F.floor((F.col("residual") - F.col("lo")) / width)
    bin_idx = F.least(F.greatest(raw, F.lit(0)), F.lit(n_bins - 1))
    counts = (
        residuals.join(bounds, keys)
        .select(*keys, bin_idx.cast("bigint").alias("bin"))
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = bounds.select(*keys, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    grid = grid.withColumn("bin", F.col("bin").cast("bigint"))
    return grid.join(counts, keys + ["bin"], "left").select(
        *keys,
        "bin",
        (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
        (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def residual_qq(residuals: DataFrame) -> DataFrame:
    """Sorted residuals against normal quantiles (Filliben positions), with
    the least-squares line of sample on theoretical and its correlation."""
    w = Window.partitionBy("ticker").orderBy("residual", "t")
    k = Window.partitionBy("ticker")
    ranked = residuals.select(
        "ticker",
        F.row_number().over(w).cast("bigint").alias("i"),
        F.count(F.lit(1)).over(k).alias("m"),
        F.col("residual").alias("sample"),
    )
    last = F.pow(F.lit(0.5), 1.0 / F.col("m"))
    u = (
        F.when(F.col("i") == F.col("m"), last)
        .when(F.col("i") == 1, 1 - last)
        .otherwise((F.col("i") - 0.3175) / (F.col("m") + 0.365))
    )
    pts = ranked.withColumn("u", u).withColumn("theoretical", normal_quantile("u"))
    sxx = F.regr_sxx("sample", "theoretical").over(k)
    syy = F.regr_syy("sample", "theoretical").over(k)
    sxy = F.regr_sxy("sample", "theoretical").over(k)
    denom = F.sqrt(sxx * syy)
    return pts.select(
        "ticker",
        "i",
        "theoretical",
        "sample",
        F.regr_slope("sample", "theoretical").over(k).alias("slope"),
        F.regr_intercept("sample", "theoretical").over(k).alias("intercept"),
        F.when(denom > 0, sxy / denom).alias("r"),
    )


def actual_vs_fitted_range(residuals: DataFrame) -> DataFrame:
    """Per (ticker, analysis): span of actual values, point count and the
    largest absolute residual."""
    return residuals.groupBy("ticker", "analysis").agg(
        F.min("actual").alias("min_actual"),
        F.max("actual").alias("max_actual"),
        F.count(F.lit(1)).alias("n_points"),
        F.max(F.abs("residual")).alias("max_abs_residual"),
    )
