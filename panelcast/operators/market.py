"""Daily market statistics across all stocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARKET_COLUMNS = [
    "date",
    "avg_price",
    "median_price",
    "std_price",
    "min_price",
    "max_price",
    "total_volume",
    "avg_volume",
    "stock_count",
]


def median_bracket(value: str, accuracy: int) -> list:
    """Aggregates giving a row count and a sketch bracket around the middle
    ranks, to be computed in the same pass as other per-key statistics."""
    d = 3.0 / accuracy
    v = F.col(value)
    br = F.percentile_approx(v, [max(0.0, 0.5 - d), min(1.0, 0.5 + d)], accuracy)
    return [F.count(v).alias("_n"), br.alias("_br")]


def exact_median(
    rows: DataFrame,
    key: str,
    value: str,
    accuracy: int = 10000,
    bounds: DataFrame | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Exact median of ``value`` per ``key`` without buffering a whole group.

    A quantile sketch brackets the two middle ranks: Spark's
    ``percentile_approx`` is a Greenwald-Khanna summary whose rank error is
    at most ``count / accuracy``, so the values it returns at
    ``0.5 -/+ 3 / accuracy`` lie at or below the lower middle value and at or
    above the upper one.  One aggregation then counts, per key, the values
    below the bracket and tallies each distinct value inside it; it combines
    map-side, so a key holding a large share of the rows sends one partial
    row per task and value.  A window over the small tally walks cumulative
    counts to the middle ranks; for an even count the median is the mean of
    the two middle values, as Spark's ``median`` interpolates it.

    ``bounds`` may supply per-key ``_n`` and ``_br`` (see
    :func:`median_bracket`) computed with other statistics; its ``carry``
    columns ride along as constants per key, so the statistics are computed
    once and the rows are scanned twice in all.
    """
    v = F.col(value)
    if bounds is None:
        bounds = rows.where(v.isNotNull()).groupBy(key).agg(*median_bracket(value, accuracy))
    keys = [key, *carry]
    stats = bounds.select(
        *keys, "_n", F.col("_br")[0].cast("double").alias("_lo"), F.col("_br")[1].cast("double").alias("_hi")
    )
    joined = rows.where(v.isNotNull()).select(key, v.cast("double").alias("_v")).join(stats, key)
    # Values below the bracket share one tally per key; so do values above.
    side = F.when(F.col("_v") < F.col("_lo"), F.lit(-1)).when(F.col("_v") > F.col("_hi"), F.lit(1)).otherwise(F.lit(0))
    tally = joined.groupBy(*keys, "_n", side.alias("_side"), F.when(side == 0, F.col("_v")).alias("_val")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    w = Window.partitionBy(key).orderBy("_side", "_val").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = tally.withColumn("_cum", F.sum("_c").over(w)).withColumn("_prev", F.col("_cum") - F.col("_c"))
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    hit1 = (F.col("_prev") < k1) & (F.col("_cum") >= k1) & (F.col("_side") == 0)
    hit2 = (F.col("_prev") < k2) & (F.col("_cum") >= k2) & (F.col("_side") == 0)
    found = ranked.groupBy(*keys).agg(
        F.max(F.when(hit1, F.col("_val"))).alias("_m1"),
        F.max(F.when(hit2, F.col("_val"))).alias("_m2"),
    )
    return found.select(*keys, (F.col("_m1") + (F.col("_m2") - F.col("_m1")) * 0.5).alias("median"))


def price_counts(rows: DataFrame) -> DataFrame:
    """Usable rows with ``adj_close`` and ``volume`` counted per date and distinct price, for :func:`market_daily_from_counts`."""
    return rows.groupBy("date", F.col("adj_close").alias("price")).agg(
        F.count("*").alias("n"), F.sum("volume").alias("volume"), F.count("volume").alias("volumes")
    )


def market_daily_from_counts(tally: DataFrame) -> DataFrame:
    """The statistics of :func:`market_daily_aggregate` from one row per date and distinct price.

    ``tally`` has date, price, ``n`` (rows at that price), ``volume`` (their
    sum) and ``volumes`` (rows that have one).  A date's distinct prices meet
    in one sorted window, its rows never do.
    """
    day, price, n = Window.partitionBy("date"), F.col("price"), F.col("n")
    ranked = tally.withColumns(
        {
            "total": F.sum("n").over(day),
            "mean": F.sum(price * n).over(day) / F.sum("n").over(day),
            "upto": F.sum("n").over(day.orderBy("price")),
        }
    )

    def at_rank(rank: Column) -> Column:
        return F.max(F.when((F.col("upto") >= rank) & (F.col("upto") - n < rank), price))

    lower, upper = at_rank(F.floor((F.col("total") + 1) / 2)), at_rank(F.floor(F.col("total") / 2) + 1)
    squares = F.sum(n * (price - F.col("mean")) * (price - F.col("mean")))
    return ranked.groupBy("date", "mean", "total").agg(
        (lower + (upper - lower) * 0.5).alias("median_price"),
        F.when(F.col("total") > 1, F.sqrt(squares / (F.col("total") - 1))).alias("std_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("total_volume"),
        F.try_divide(F.sum("volume"), F.sum("volumes")).cast("double").alias("avg_volume"),
    ).select(F.col("mean").alias("avg_price"), F.col("total").alias("stock_count"), "*").select(*MARKET_COLUMNS)


def market_daily_aggregate(
    rows: DataFrame,
    price_col: str = "adj_close",
    volume_col: str = "volume",
    approx_median: bool = False,
    median_accuracy: int = 10000,
) -> DataFrame:
    """Per date: mean, median, sample std, min and max price; volume sum and
    mean; row count (repeats count twice).

    ``rows`` must already be the usable, non-index rows.  The exact median
    is found by selection (see :func:`exact_median`), so a day with very
    many rows, such as one full of intraday bars, is never buffered in one
    task.  ``approx_median=True`` returns the sketch value alone, whose rank
    error is at most ``1/median_accuracy`` of the day's count.
    """
    price = F.col(price_col)
    aggs = [F.avg(price).alias("avg_price")]
    if approx_median:
        aggs.append(F.percentile_approx(price, 0.5, median_accuracy).cast("double").alias("median_price"))
    else:
        aggs.extend(median_bracket(price_col, median_accuracy))
    stats = rows.groupBy("date").agg(
        *aggs,
        F.stddev_samp(price).alias("std_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.coalesce(F.sum(volume_col), F.lit(0)).cast("bigint").alias("total_volume"),
        F.avg(volume_col).alias("avg_volume"),
        F.count(F.lit(1)).alias("stock_count"),
    )
    if approx_median:
        return stats.select(*MARKET_COLUMNS)
    carry = tuple(c for c in MARKET_COLUMNS if c not in ("date", "median_price"))
    medians = exact_median(rows, "date", price_col, median_accuracy, bounds=stats, carry=carry)
    return medians.withColumnRenamed("median", "median_price").select(*MARKET_COLUMNS)
