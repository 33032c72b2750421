"""Jobs over the whole market's history: index, risk, correlated tickers and revised quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas
from quotelake.jobs.sql_parts import CURRENT_ROWS_SQL, capture_date_sql, nan_null_sql
from quotelake.operators import market
from quotelake.operators.snapshots import with_capture_date
from quotelake.tables import read_table


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.daily_values(read_table(spark, tables_dir, "raw_snapshots"), read_table(spark, tables_dir, "refined_quotes"))


_DAILY_SQL = f"""a AS (
  SELECT capture_date AS d, ticker, regularMarketPrice AS p, CAST(marketCap AS DOUBLE) AS v, 1 AS landed FROM ({CURRENT_ROWS_SQL})
  UNION ALL SELECT make_date(CAST(dat_ano_rffc AS INT), CAST(dat_mes_rffc AS INT), CAST(dat_dia_rffc AS INT)), ticker, preco_mercado, capitalizao_mercado, 0
  FROM refined_quotes),
u AS (SELECT *, max(landed) OVER (PARTITION BY d, ticker) AS any_landed FROM a),
s AS (SELECT d, ticker, max(p) FILTER (WHERE p > 0 AND isfinite(p)) AS p, max(v) FILTER (WHERE v > 0 AND isfinite(v)) AS v
      FROM u WHERE landed = any_landed GROUP BY d, ticker),
days AS (SELECT d, lag(d) OVER (ORDER BY d) AS before FROM (SELECT DISTINCT d FROM a))"""

_GROWTH_SQL = """m AS (
  SELECT s.d, s.ticker, s.p / (SELECT arg_max(e.p, e.d) FROM s e WHERE e.ticker = s.ticker AND e.d < s.d AND e.p IS NOT NULL) AS ratio,
         (SELECT arg_max(e.v, e.d) FROM s e WHERE e.ticker = s.ticker AND e.d < s.d AND e.v IS NOT NULL) AS w FROM s WHERE s.p IS NOT NULL)"""


def market_index(spark: SparkSession, tables_dir: str, base: float = 100.0) -> DataFrame:
    """A price index weighted by market value, of the whole market and of each sector, on every day of the table."""
    return market.market_index(_daily(spark, tables_dir), read_table(spark, tables_dir, "tickers"), base)


MARKET_INDEX_SQL = f"""
WITH {_DAILY_SQL}, {_GROWTH_SQL},
i AS (SELECT NULL AS sector UNION ALL SELECT DISTINCT sector FROM tickers WHERE sector IS NOT NULL),
t AS (SELECT NULL AS sector, ticker FROM (SELECT DISTINCT ticker FROM s) UNION ALL SELECT sector, ticker FROM tickers WHERE sector IS NOT NULL),
g AS (SELECT t.sector, m.d, sum(ratio * w) / sum(w) AS growth, count(*) AS n FROM m JOIN t USING (ticker) WHERE ratio IS NOT NULL AND w IS NOT NULL GROUP BY ALL)
SELECT i.sector, days.d AS table_date, coalesce(growth, 1.0) AS growth,
       100.0 * product(coalesce(growth, 1.0)) OVER (PARTITION BY i.sector ORDER BY days.d) AS level, coalesce(n, 0) AS n_members
FROM i CROSS JOIN days LEFT JOIN g ON g.d = days.d AND g.sector IS NOT DISTINCT FROM i.sector
"""


def ticker_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker the deviation of its daily returns, and how far they follow the whole market's."""
    return market.risk_profile(_daily(spark, tables_dir), read_table(spark, tables_dir, "tickers"))


_RETURNS_SQL = "r AS (SELECT s.d, s.ticker, s.p / e.p - 1 AS x FROM s JOIN days USING (d) JOIN s e ON e.ticker = s.ticker AND e.d = days.before WHERE s.p / e.p IS NOT NULL)"

TICKER_RISK_PROFILE_SQL = f"""
WITH {_DAILY_SQL}, {_GROWTH_SQL}, {_RETURNS_SQL},
g AS (SELECT d, sum(ratio * w) / sum(w) - 1 AS y FROM m WHERE ratio IS NOT NULL AND w IS NOT NULL GROUP BY d)
SELECT ticker, count(*) AS n_returns, stddev_samp(x) AS volatility,
       CASE WHEN min(coalesce(y, 0)) < max(coalesce(y, 0)) THEN covar_pop(x, coalesce(y, 0)) / var_pop(coalesce(y, 0)) END AS beta
FROM r LEFT JOIN g USING (d) GROUP BY ticker
"""


def correlated_peers(spark: SparkSession, tables_dir: str, n_peers: int = 5, min_days: int = 20) -> DataFrame:
    """For each ticker the others whose daily returns correlate most with its own."""
    return market.correlated_peers(_daily(spark, tables_dir), n_peers, min_days)


CORRELATED_PEERS_SQL = f"""
WITH {_DAILY_SQL}, {_RETURNS_SQL}
SELECT a.ticker, CAST(row_number() OVER (PARTITION BY a.ticker ORDER BY corr(a.x, b.x) DESC, b.ticker) AS INT) AS peer_rank,
       b.ticker AS peer, corr(a.x, b.x) AS correlation, count(*) AS n_days
FROM r a JOIN r b ON a.d = b.d AND a.ticker <> b.ticker GROUP BY a.ticker, b.ticker
HAVING count(*) >= 20 AND min(a.x) < max(a.x) AND min(b.x) < max(b.x) QUALIFY peer_rank <= 5
"""


def quote_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every successive version of each day's quote with the time from which and until which it held."""
    return market.revision_history(with_capture_date(read_table(spark, tables_dir, "raw_snapshots")), schemas.SNAPSHOT_ATTRIBUTES)


_CLEAN_SQL = ", ".join(f"{nan_null_sql(c) if c in schemas.DOUBLE_ATTRIBUTES else c} AS {c}" for c in schemas.SNAPSHOT_ATTRIBUTES)

QUOTE_REVISION_HISTORY_SQL = f"""
WITH c AS (SELECT {capture_date_sql()} AS capture_date, ticker, file_written_at, object_key, {_CLEAN_SQL} FROM raw_snapshots),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY capture_date, ticker, file_written_at ORDER BY object_key DESC) = 1),
v AS (SELECT *, row({", ".join(schemas.SNAPSHOT_ATTRIBUTES)}) AS now FROM k),
n AS (SELECT *, lag(now) OVER w AS before, row_number() OVER w AS i FROM v WINDOW w AS (PARTITION BY capture_date, ticker ORDER BY file_written_at))
SELECT capture_date, ticker, CAST(row_number() OVER w AS INT) AS revision, file_written_at AS valid_from, lead(file_written_at) OVER w AS valid_to,
       object_key, {", ".join(schemas.SNAPSHOT_ATTRIBUTES)}
FROM n WHERE i = 1 OR now IS DISTINCT FROM before WINDOW w AS (PARTITION BY capture_date, ticker ORDER BY file_written_at)
"""
