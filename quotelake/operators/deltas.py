"""Day-over-day price changes against the previous day of the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.quotes import price_change


def previous_days(days: DataFrame, day_col: str = "day", out: str = "baseline_day") -> DataFrame:
    """Each distinct day with the greatest earlier day of the set (NULL for the first).

    The input holds one row per calendar day, so ordering it in one task is cheap:
    its size is bounded by the calendar span, not by the number of quotes.
    """
    distinct = days.select(F.col(day_col).alias(day_col)).where(F.col(day_col).isNotNull()).distinct()
    return distinct.withColumn(out, F.lag(day_col).over(Window.orderBy(day_col)))


def with_price_change(
    series: DataFrame,
    day_col: str = "day",
    key_col: str = "ticker",
    price_col: str = "price",
    out: str = "change",
    fill: float | None = 0.0,
    days: DataFrame | None = None,
) -> DataFrame:
    """Add each row's price change against the same key on the table's previous day.

    `series` holds at most one row per (day, key). The baseline of day D is the
    greatest day before D over `days` (default: the days of `series`), not the
    key's own previous row: a key absent on the baseline day gets `fill`, as does
    a missing price on either side.

    Plan: the day table is calendar-sized and joins by broadcast; the baseline
    price is a `lag` over each key's rows ordered by day, which holds one row per
    day and so stays bounded however hot the key is.
    """
    baselines = previous_days(series if days is None else days, day_col, "_baseline_day")
    w = Window.partitionBy(key_col).orderBy(day_col)
    with_prev = (
        series.join(F.broadcast(baselines), day_col, "left")
        .withColumn("_prev_day", F.lag(day_col).over(w))
        .withColumn("_prev_price", F.lag(price_col).over(w))
    )
    baseline_price = F.when(F.col("_prev_day") == F.col("_baseline_day"), F.col("_prev_price"))
    return (
        with_prev.withColumn(out, price_change(F.col(price_col), baseline_price, fill))
        .withColumnRenamed("_baseline_day", "baseline_day")
        .drop("_prev_day", "_prev_price")
    )


def latest_day_texts(df: DataFrame, y: str, m: str, d: str) -> DataFrame:
    """One row: the greatest (year, month, day) tuple compared element by element as text.

    Text comparison ranks '9' above '10', as the table's day keys always did; an
    empty input gives one row of NULLs.
    """
    best = df.select(F.max(F.struct(F.col(y).alias("y"), F.col(m).alias("m"), F.col(d).alias("d"))).alias("t"))
    return best.select(F.col("t.y").alias(y), F.col("t.m").alias(m), F.col("t.d").alias(d))
