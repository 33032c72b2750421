"""Jobs over the quote history: day-over-day changes and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.coerce import nan_to_null
from quotelake.functions.dates import parts_to_date
from quotelake.functions.quotes import intraday_range, price_change
from quotelake.jobs.sql_parts import CURRENT_ROWS_SQL, capture_date_sql, nan_null_sql
from quotelake.operators import reports
from quotelake.operators.deltas import previous_days, with_price_change
from quotelake.operators.snapshots import current_rows, with_capture_date
from quotelake.plans.refine import stored_day_prices
from quotelake.schemas import DAY_KEYS
from quotelake.tables import read_table


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current raw rows with `change` against the previous capture day of the whole table."""
    cur = current_rows(read_table(spark, tables_dir, "raw_snapshots"), ["regularMarketPrice", "dayHigh", "dayLow"])
    series = cur.withColumn("price", nan_to_null(F.col("regularMarketPrice")))
    return with_price_change(series, "capture_date", "ticker", "price", "change")


_CHANGES_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL}),
days AS (SELECT d, lag(d) OVER (ORDER BY d) AS prev FROM (SELECT DISTINCT capture_date AS d FROM cur)),
ch AS (
  SELECT c.*, {nan_null_sql('c.regularMarketPrice')} AS price,
         coalesce({nan_null_sql('c.regularMarketPrice')} - {nan_null_sql('p.regularMarketPrice')}, 0.0) AS change
  FROM cur c JOIN days ON days.d = c.capture_date
  LEFT JOIN cur p ON p.ticker = c.ticker AND p.capture_date = days.prev
)
"""


def delta_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every landed day and ticker: price, intraday range and change since the previous table day."""
    ch = _changes(spark, tables_dir)
    return ch.select("capture_date", "ticker", F.col("price").alias("preco_mercado"),
                     intraday_range(F.col("dayHigh"), F.col("dayLow")).alias("delta_variacao_do_dia"),
                     F.col("change").alias("delta_variacao_dia_anterior"))


DELTA_HISTORY_SQL = _CHANGES_SQL + f"""
SELECT capture_date, ticker, price AS preco_mercado,
       {nan_null_sql('dayHigh')} - {nan_null_sql('dayLow')} AS delta_variacao_do_dia,
       change AS delta_variacao_dia_anterior
FROM ch
"""


def daily_top_movers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per capture day, the `n` tickers with the largest price change (ties by ticker)."""
    ch = _changes(spark, tables_dir)
    top = reports.top_n_per_group(ch, "capture_date", [F.desc("change"), F.asc("ticker")], n)
    return top.select("capture_date", F.col("rank").cast("int").alias("rank"), "ticker",
                      F.col("price").alias("preco_mercado"), F.col("change").alias("delta_variacao_dia_anterior"))


DAILY_TOP_MOVERS_SQL = _CHANGES_SQL + """
SELECT capture_date, CAST(rk AS INT) AS rank, ticker, price AS preco_mercado, change AS delta_variacao_dia_anterior
FROM (SELECT *, row_number() OVER (PARTITION BY capture_date ORDER BY change DESC, ticker) AS rk FROM ch)
WHERE rk <= 10
"""


def market_cap_daily_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers ranked densely by market value on every capture day."""
    cur = current_rows(read_table(spark, tables_dir, "raw_snapshots"), ["marketCap"]).where(F.col("marketCap").isNotNull())
    ranked = reports.dense_rank_within(cur.select("capture_date", "ticker", "marketCap"),
                                       "capture_date", "marketCap", "cap_rank")
    return ranked.select("capture_date", "ticker", "marketCap", "cap_rank")


MARKET_CAP_DAILY_RANK_SQL = f"""
SELECT capture_date, ticker, marketCap,
       CAST(dense_rank() OVER (PARTITION BY capture_date ORDER BY marketCap DESC) AS INT) AS cap_rank
FROM ({CURRENT_ROWS_SQL}) WHERE marketCap IS NOT NULL
"""


def sector_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture day and sector: tickers quoted, total market value and mean intraday range."""
    cur = current_rows(read_table(spark, tables_dir, "raw_snapshots"), ["sector", "marketCap", "dayHigh", "dayLow"])
    return reports.sector_summary(cur).select("capture_date", "sector", "n_tickers", "total_market_cap", "mean_range")


SECTOR_DAILY_SUMMARY_SQL = f"""
SELECT capture_date, sector, count(*) AS n_tickers, CAST(sum(marketCap) AS BIGINT) AS total_market_cap,
       avg({nan_null_sql('dayHigh')} - {nan_null_sql('dayLow')}) AS mean_range
FROM ({CURRENT_ROWS_SQL}) GROUP BY capture_date, sector
"""


def price_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: its longest run of consecutive table days with a positive change, and its last day."""
    return reports.longest_positive_streaks(_changes(spark, tables_dir))


PRICE_STREAKS_SQL = _CHANGES_SQL + """
, dn AS (SELECT d, row_number() OVER (ORDER BY d) AS n FROM days),
runs AS (
  SELECT ticker, grp, count(*) AS len, max(capture_date) AS e FROM (
    SELECT ticker, capture_date, n - row_number() OVER (PARTITION BY ticker ORDER BY n) AS grp
    FROM ch JOIN dn ON dn.d = ch.capture_date WHERE change > 0) GROUP BY ticker, grp)
SELECT ticker, CAST(max(len) AS INT) AS longest_streak, arg_max(e, len * 100000 + datediff('day', DATE '1970-01-01', e)) AS streak_end
FROM runs GROUP BY ticker
"""


def ticker_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table days on which a ticker is missing between its first and last appearance."""
    dated = with_capture_date(read_table(spark, tables_dir, "raw_snapshots").select("object_key", "ticker"))
    return reports.coverage_gaps(dated)


TICKER_COVERAGE_GAPS_SQL = f"""
WITH r AS (SELECT DISTINCT ticker, {capture_date_sql()} AS d FROM raw_snapshots),
days AS (SELECT DISTINCT d FROM r),
span AS (SELECT ticker, min(d) AS f, max(d) AS l FROM r GROUP BY ticker)
SELECT s.ticker, days.d AS missing_date FROM span s JOIN days ON days.d > s.f AND days.d < s.l
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.ticker = s.ticker AND r.d = days.d)
"""


def ticker_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct company-name spelling per ticker, with the days it was used."""
    dated = with_capture_date(read_table(spark, tables_dir, "raw_snapshots").select("object_key", "ticker", "longName"))
    return reports.name_history(dated)


TICKER_NAME_HISTORY_SQL = f"""
SELECT ticker, longName, min(d) AS first_date, max(d) AS last_date, count(DISTINCT d) AS n_days
FROM (SELECT *, {capture_date_sql()} AS d FROM raw_snapshots) WHERE longName IS NOT NULL
GROUP BY ticker, longName
"""


def latest_file_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture day: files landed, the last one, landing extremes and late files."""
    dated = with_capture_date(read_table(spark, tables_dir, "raw_snapshots").select("object_key", "file_written_at"))
    return reports.file_landing(dated).select("capture_date", "n_files", "latest_key", "first_written_at",
                                              "last_written_at", "n_late_files")


LATEST_FILE_PER_DAY_SQL = f"""
WITH f AS (SELECT object_key, {capture_date_sql()} AS d, max(file_written_at) AS w FROM raw_snapshots GROUP BY 1, 2)
SELECT d AS capture_date, count(*) AS n_files, arg_max(object_key, (epoch_us(w), object_key)) AS latest_key,
       min(w) AS first_written_at, max(w) AS last_written_at,
       count(*) FILTER (WHERE CAST(w AT TIME ZONE 'UTC' AS DATE) > d) AS n_late_files
FROM f GROUP BY d
"""


def raw_snapshot_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed raw file: repeats, missing prices, crossed and missing ranges, late landing."""
    dated = with_capture_date(read_table(spark, tables_dir, "raw_snapshots"))
    return reports.file_validation(dated)


RAW_SNAPSHOT_VALIDATION_SQL = f"""
SELECT object_key, min({capture_date_sql()}) AS path_date, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers,
       count(*) - count(DISTINCT ticker) AS n_repeated,
       count(*) FILTER (WHERE regularMarketPrice IS NULL OR isnan(regularMarketPrice)) AS n_null_price,
       count(*) FILTER (WHERE dayLow IS NOT NULL AND dayHigh IS NOT NULL AND dayLow > dayHigh) AS n_crossed,
       count(*) FILTER (WHERE dayLow IS NULL OR dayHigh IS NULL) AS n_null_range,
       CAST(max(file_written_at) AT TIME ZONE 'UTC' AS DATE) > min({capture_date_sql()}) AS landed_late
FROM raw_snapshots GROUP BY object_key
"""


def approx_distinct_tickers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tickers per capture day, without exact distinct counting."""
    dated = with_capture_date(read_table(spark, tables_dir, "raw_snapshots").select("object_key", "ticker"))
    return reports.approx_distinct_per_day(dated)


def approx_range_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture day: count of ranges and approximate median and 90th percentile range."""
    cur = current_rows(read_table(spark, tables_dir, "raw_snapshots"), ["dayHigh", "dayLow"])
    return reports.approx_range_quantiles(cur)


def baseline_day_per_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each landed capture day, the greatest earlier day of the whole table and the gap."""
    raw_days = with_capture_date(read_table(spark, tables_dir, "raw_snapshots").select("object_key")).select(
        F.col("capture_date").alias("day")).distinct()
    stored_days = read_table(spark, tables_dir, "refined_quotes").select(*DAY_KEYS).distinct().select(
        parts_to_date(*[F.col(c) for c in DAY_KEYS]).alias("day"))
    prev = previous_days(raw_days.unionByName(stored_days), "day", "baseline_date")
    return (prev.join(raw_days, "day", "left_semi")
            .select(F.col("day").alias("capture_date"), "baseline_date",
                    F.date_diff(F.col("day"), F.col("baseline_date")).cast("int").alias("gap_days")))


BASELINE_DAY_PER_CAPTURE_SQL = f"""
WITH raw AS (SELECT DISTINCT {capture_date_sql()} AS d FROM raw_snapshots),
st AS (SELECT DISTINCT make_date(CAST(dat_ano_rffc AS INT), CAST(dat_mes_rffc AS INT), CAST(dat_dia_rffc AS INT)) AS d
       FROM refined_quotes),
alld AS (SELECT d FROM raw UNION SELECT d FROM st)
SELECT raw.d AS capture_date, b.bd AS baseline_date, CAST(raw.d - b.bd AS INT) AS gap_days
FROM raw LEFT JOIN (SELECT d, lag(d) OVER (ORDER BY d) AS bd FROM alld) b ON b.d = raw.d
"""


def _stored_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, its greatest non-null stored price on the latest stored day (text comparison)."""
    refined = read_table(spark, tables_dir, "refined_quotes")
    from quotelake.operators.deltas import latest_day_texts

    latest = latest_day_texts(refined, *DAY_KEYS)
    return stored_day_prices(refined).join(latest, DAY_KEYS, "left_semi").select(
        "ticker", F.col("stored_price").alias("preco_mercado_anterior"))


_STORED_BASELINE_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL}),
lastday AS (SELECT dat_ano_rffc, dat_mes_rffc, dat_dia_rffc FROM refined_quotes
            ORDER BY dat_ano_rffc DESC, dat_mes_rffc DESC, dat_dia_rffc DESC LIMIT 1),
base AS (SELECT q.ticker, max({nan_null_sql('q.preco_mercado')}) AS bp FROM refined_quotes q JOIN lastday USING
         (dat_ano_rffc, dat_mes_rffc, dat_dia_rffc) GROUP BY q.ticker)
"""


def prior_snapshot_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current raw quote with the same ticker's price on the latest stored refined day."""
    cur = current_rows(read_table(spark, tables_dir, "raw_snapshots"), ["regularMarketPrice"])
    joined = cur.join(_stored_baseline(spark, tables_dir), "ticker", "left")
    return joined.select("capture_date", "ticker", nan_to_null(F.col("regularMarketPrice")).alias("preco_mercado"),
                         "preco_mercado_anterior")


PRIOR_SNAPSHOT_JOIN_SQL = _STORED_BASELINE_SQL + f"""
SELECT c.capture_date, c.ticker, {nan_null_sql('c.regularMarketPrice')} AS preco_mercado, b.bp AS preco_mercado_anterior
FROM cur c LEFT JOIN base b ON b.ticker = c.ticker
"""


def prior_day_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current raw quote's price change against the latest stored refined day; 0.0 if not computable."""
    cur = current_rows(read_table(spark, tables_dir, "raw_snapshots"), ["regularMarketPrice"])
    joined = cur.join(_stored_baseline(spark, tables_dir), "ticker", "left")
    return joined.select("capture_date", "ticker",
                         price_change(F.col("regularMarketPrice"), F.col("preco_mercado_anterior"))
                         .alias("delta_variacao_dia_anterior"))


PRIOR_DAY_DELTA_SQL = _STORED_BASELINE_SQL + f"""
SELECT c.capture_date, c.ticker, coalesce({nan_null_sql('c.regularMarketPrice')} - b.bp, 0.0) AS delta_variacao_dia_anterior
FROM cur c LEFT JOIN base b ON b.ticker = c.ticker
"""


def weekly_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and week from Monday: first open, highest high, lowest low, last price, volume and days landed."""
    cur = current_rows(read_table(spark, tables_dir, "raw_snapshots"), ["regularMarketPrice", "open", "dayHigh", "dayLow", "volume"])
    opening, price = nan_to_null(F.col("open")), nan_to_null(F.col("regularMarketPrice"))
    return cur.groupBy("ticker", F.date_trunc("week", "capture_date").cast("date").alias("week_start")).agg(
        F.min_by(opening, F.when(opening.isNotNull(), F.col("capture_date"))).alias("open"),
        F.max(nan_to_null(F.col("dayHigh"))).alias("high"),
        F.min(nan_to_null(F.col("dayLow"))).alias("low"),
        F.max_by(price, F.when(price.isNotNull(), F.col("capture_date"))).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_days"))


WEEKLY_PRICE_BARS_SQL = f"""
WITH cur AS (SELECT ticker, CAST(date_trunc('week', capture_date) AS DATE) AS week_start, capture_date AS d, volume,
                    {nan_null_sql('open')} AS o, {nan_null_sql('dayHigh')} AS h, {nan_null_sql('dayLow')} AS l,
                    {nan_null_sql('regularMarketPrice')} AS c FROM ({CURRENT_ROWS_SQL}))
SELECT ticker, week_start, arg_min(o, d) FILTER (o IS NOT NULL) AS open, max(h) AS high, min(l) AS low,
       arg_max(c, d) FILTER (c IS NOT NULL) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_days
FROM cur GROUP BY ticker, week_start
"""


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, the deepest fall of its price from an earlier high, over stored and landed days."""
    def series(df: DataFrame, day, price: str, landed: int) -> DataFrame:
        usable = (F.col(price) > 0) & (nan_to_null(F.col(price)) < float("inf"))
        return df.select(day.alias("day"), "ticker", F.when(usable, F.col(price)).alias("price"), F.lit(landed).alias("landed"))

    cur = current_rows(read_table(spark, tables_dir, "raw_snapshots"), ["regularMarketPrice"])
    daily = (series(cur, F.col("capture_date"), "regularMarketPrice", 1)
             .unionByName(series(read_table(spark, tables_dir, "refined_quotes"), parts_to_date(*map(F.col, DAY_KEYS)), "preco_mercado", 0))
             .groupBy("day", "ticker").agg(F.max(F.struct("landed", "price")).alias("best"))
             .select("day", "ticker", F.col("best.price").alias("price")).where("price IS NOT NULL"))
    earlier = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    falls = daily.withColumn("peak", F.max(F.struct("price", "day")).over(earlier)).where("price < peak.price")
    deepest = falls.groupBy("ticker").agg(F.min(F.struct((F.col("price") / F.col("peak.price")).alias("left"), "day", "price", "peak")).alias("m"))
    return deepest.select("ticker", (1 - F.col("m.left")).alias("drawdown"), F.col("m.peak.day").alias("peak_date"),
                          F.col("m.peak.price").alias("peak_price"), F.col("m.day").alias("trough_date"), F.col("m.price").alias("trough_price"))


MAX_DRAWDOWN_SQL = f"""
WITH a AS (
  SELECT capture_date AS d, ticker, regularMarketPrice AS p, 1 AS landed FROM ({CURRENT_ROWS_SQL})
  UNION ALL SELECT make_date(CAST(dat_ano_rffc AS INT), CAST(dat_mes_rffc AS INT), CAST(dat_dia_rffc AS INT)), ticker, preco_mercado, 0
  FROM refined_quotes),
u AS (SELECT *, max(landed) OVER (PARTITION BY d, ticker) AS any_landed FROM a),
s AS (SELECT d, ticker, max(p) AS p FROM u WHERE landed = any_landed AND p > 0 AND isfinite(p) GROUP BY d, ticker),
h AS (SELECT *, max(p) OVER (PARTITION BY ticker ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak FROM s),
t AS (SELECT * FROM h WHERE p < peak QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY p / peak, d) = 1)
SELECT ticker, 1 - p / peak AS drawdown, (SELECT max(s.d) FROM s WHERE s.ticker = t.ticker AND s.d < t.d AND s.p = t.peak) AS peak_date,
       peak AS peak_price, d AS trough_date, p AS trough_price
FROM t
"""
