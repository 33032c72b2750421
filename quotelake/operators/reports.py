"""Reports over quote history: movers, ranks, sector totals, streaks, coverage and file health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.coerce import nan_to_null
from quotelake.functions.quotes import intraday_range
from quotelake.functions.utc import utc_date
from quotelake.operators.deltas import previous_days


def top_n_per_group(df: DataFrame, group: str, order: list, n: int, rank_col: str = "rank",
                    salt_buckets: int = 64, salt_col: str = "ticker") -> DataFrame:
    """The first `n` rows of each group by `order`, ranked 1..n.

    Two phases keep a huge group from being sorted in one task: each group is
    first cut to `n` rows per salt bucket (a hash of `salt_col`), then the at most
    `n * salt_buckets` survivors per group are ranked exactly.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_col), F.lit(salt_buckets)))
    local = salted.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order)))
    survivors = local.where(F.col("_r") <= n).drop("_r", "_salt")
    ranked = survivors.withColumn(rank_col, F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= n)


def dense_rank_within(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Dense rank of `value` descending within `group` (equal values share a rank).

    Ranks are computed over the distinct values of each group, then joined back,
    so repeated values never widen the sort.
    """
    values = df.select(group, value).distinct()
    ranked = values.withColumn(out, F.dense_rank().over(Window.partitionBy(group).orderBy(F.desc(value))).cast("int"))
    return df.join(ranked, [group, value])


def sector_summary(current: DataFrame) -> DataFrame:
    """Per (capture_date, sector): tickers quoted, total market value, mean intraday range."""
    return current.groupBy("capture_date", "sector").agg(
        F.count("*").alias("n_tickers"),
        F.sum("marketCap").alias("total_market_cap"),
        F.avg(intraday_range(F.col("dayHigh"), F.col("dayLow"))).alias("mean_range"),
    )


def longest_positive_streaks(changes: DataFrame, day_col: str = "capture_date", key: str = "ticker",
                             change: str = "change") -> DataFrame:
    """Per key, the longest run of consecutive table days with a positive change, and its end.

    Days are numbered over the distinct days of the table, so a run breaks when a
    table day is skipped. Gaps-and-islands: positive rows of one run share
    `day_number - row_number`; each key's rows are bounded by the number of days.
    """
    day_numbers = previous_days(changes.select(F.col(day_col).alias("d")), "d", "_p").select(
        "d", F.row_number().over(Window.orderBy("d")).alias("_dn"))
    pos = (changes.where(F.col(change) > 0)
           .join(F.broadcast(day_numbers), F.col(day_col) == F.col("d")).drop("d"))
    w = Window.partitionBy(key).orderBy("_dn")
    islands = pos.withColumn("_grp", F.col("_dn") - F.row_number().over(w))
    runs = islands.groupBy(key, "_grp").agg(F.count("*").cast("int").alias("len"), F.max(day_col).alias("end"))
    return runs.groupBy(key).agg(
        F.max_by(F.struct("len", "end"), F.struct("len", "end")).alias("best")
    ).select(key, F.col("best.len").alias("longest_streak"), F.col("best.end").alias("streak_end"))


def coverage_gaps(dated: DataFrame, day_col: str = "capture_date", key: str = "ticker") -> DataFrame:
    """(key, day) pairs of table days strictly between a key's first and last day where it is absent.

    The table's days are numbered (a calendar-sized table, broadcast); where a key's
    numbers jump, only the skipped ones are generated.
    """
    present = dated.select(key, F.col(day_col).alias("missing_date")).distinct()
    days = present.select("missing_date").distinct().select(
        "missing_date", F.row_number().over(Window.orderBy("missing_date")).alias("_n"))
    following = F.lead("_n").over(Window.partitionBy(key).orderBy("_n"))
    jumps = present.join(F.broadcast(days), "missing_date").select(key, "_n", following.alias("_next")).where("_next > _n + 1")
    skipped = jumps.select(key, F.explode(F.sequence(F.col("_n") + 1, F.col("_next") - 1)).alias("_n"))
    return skipped.join(F.broadcast(days), "_n").select(key, "missing_date")


def name_history(dated: DataFrame) -> DataFrame:
    """Per (ticker, longName) as landed: first and last capture day and the days it was used."""
    return dated.where(F.col("longName").isNotNull()).groupBy("ticker", "longName").agg(
        F.min("capture_date").alias("first_date"), F.max("capture_date").alias("last_date"),
        F.count_distinct("capture_date").alias("n_days"))


def file_landing(dated: DataFrame) -> DataFrame:
    """Per capture day: files landed, the last one, landing extremes and files landed after the day."""
    files = dated.groupBy("object_key", "capture_date").agg(F.max("file_written_at").alias("written"))
    return files.groupBy("capture_date").agg(
        F.count("object_key").alias("n_files"),
        F.max_by("object_key", F.struct("written", "object_key")).alias("latest_key"),
        F.min("written").alias("first_written_at"),
        F.max("written").alias("last_written_at"),
        F.count(F.when(utc_date(F.col("written")) > F.col("capture_date"), True)).alias("n_late_files"),
    )


def file_validation(dated: DataFrame) -> DataFrame:
    """Per raw file: rows, distinct tickers, repeats, missing prices, crossed and missing ranges."""
    raw_low, raw_high = F.col("dayLow"), F.col("dayHigh")
    per_file = dated.groupBy("object_key").agg(
        F.min("capture_date").alias("path_date"),
        F.count("*").alias("n_rows"),
        F.count_distinct("ticker").alias("n_tickers"),
        F.count(F.when(nan_to_null(F.col("regularMarketPrice")).isNull(), True)).alias("n_null_price"),
        F.count(F.when(raw_low.isNotNull() & raw_high.isNotNull() & (raw_low > raw_high), True)).alias("n_crossed"),
        F.count(F.when(raw_low.isNull() | raw_high.isNull(), True)).alias("n_null_range"),
        F.max("file_written_at").alias("_written"),
    )
    return per_file.select(
        "object_key", "path_date", "n_rows", "n_tickers",
        (F.col("n_rows") - F.col("n_tickers")).alias("n_repeated"),
        "n_null_price", "n_crossed", "n_null_range",
        (utc_date(F.col("_written")) > F.col("path_date")).alias("landed_late"),
    )


def approx_distinct_per_day(dated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tickers per capture day (HyperLogLog++, relative std. error `rsd`)."""
    return dated.groupBy("capture_date").agg(
        F.approx_count_distinct("ticker", rsd).cast("double").alias("est_tickers"))


def approx_range_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per capture day: exact count of ranges and approximate median and 90th percentile.

    `percentile_approx` returns observed values with rank error at most 1/accuracy.
    """
    ranged = current.withColumn("_range", intraday_range(F.col("dayHigh"), F.col("dayLow"))).where(F.col("_range").isNotNull())
    q = F.percentile_approx("_range", [0.5, 0.9], accuracy)
    return ranged.groupBy("capture_date").agg(F.count("*").alias("n_ranges"), q.alias("_q")).select(
        "capture_date", "n_ranges", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
