"""Measures over the whole market's daily prices: an index, risk and correlation.

A day's price of a ticker comes from its current raw row, or else from the stored table. Only
positive, finite values are usable; other days count as days without one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.dates import parts_to_date
from quotelake.operators.deltas import previous_days
from quotelake.operators.snapshots import current_rows
from quotelake.schemas import DAY_KEYS
from quotelake.workers import ship_package_by_value

ship_package_by_value()

#: Tickers that are compared with each other in one task: a cell holds two such blocks.
BLOCK_TICKERS = 1024


def _usable(name: str):
    value = F.col(name).cast("double")
    return F.when((value > 0) & (value < float("inf")), value)  # NaN counts as greater than infinity


def daily_values(raw: DataFrame, refined: DataFrame) -> DataFrame:
    """(day, ticker, price, value) for every day and ticker with a row; what is not usable is null.

    Where a ticker has raw and stored rows on a day, the raw one alone counts; of repeated stored rows the greatest values do.
    """
    landed = current_rows(raw, ["regularMarketPrice", "marketCap"]).select(
        F.col("capture_date").alias("day"), "ticker", F.struct(_usable("regularMarketPrice").alias("price"), _usable("marketCap").alias("value")).alias("raw"))
    stored = refined.select(parts_to_date(*DAY_KEYS).alias("day"), "ticker", _usable("preco_mercado").alias("price"),
                            _usable("capitalizao_mercado").alias("value"))
    merged = landed.unionByName(stored, allowMissingColumns=True).where(F.col("day").isNotNull()).groupBy("day", "ticker").agg(
        F.max("raw").alias("raw"), F.max("price").alias("price"), F.max("value").alias("value"))
    return merged.select("day", "ticker", *(F.when(F.col("raw").isNotNull(), F.col(f"raw.{c}")).otherwise(F.col(c)).alias(c) for c in ("price", "value")))


def market_index(daily: DataFrame, tickers: DataFrame, base: float = 100.0) -> DataFrame:
    """(sector, table_date, growth, level, n_members): an index over all tickers (sector null) and one for each sector.

    A day's growth is the mean over its members of price to latest earlier price, weighted by the
    latest earlier market value, so a ticker that enters, leaves or misses days moves nothing by that.
    """
    before = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    moves = daily.select("day", "ticker", "price", F.last("price", True).over(before).alias("old"), F.last("value", True).over(before).alias("weight"))
    members = (moves.where("price IS NOT NULL AND old IS NOT NULL AND weight IS NOT NULL")
               .join(tickers.select("ticker", "sector"), "ticker", "left")
               .withColumn("sector", F.explode(F.when(F.col("sector").isNull(), F.array("sector")).otherwise(F.array(F.lit(None), "sector")))))
    grown = members.groupBy("sector", "day").agg((F.sum(F.col("weight") * F.col("price") / F.col("old")) / F.sum("weight")).alias("growth"),
                                                 F.count(F.lit(1)).alias("n_members"))
    # Every index has a row on every table day: as many as the calendar and the list of sectors have.
    days = sorted(r.day for r in daily.select("day").distinct().collect())
    every = F.explode(F.array(*map(F.lit, days)).cast("array<date>")).alias("day")
    whole = daily.sparkSession.range(1).select(F.lit(None).cast("string").alias("sector"), every)
    grid = whole.unionByName(tickers.where("sector IS NOT NULL").select("sector").distinct().select("sector", every))
    full = grid.unionByName(grown, allowMissingColumns=True).groupBy("sector", "day").agg(
        F.coalesce(F.max("growth"), F.lit(1.0)).alias("growth"), F.coalesce(F.max("n_members"), F.lit(0)).alias("n_members"))
    so_far = Window.partitionBy("sector").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return full.select("sector", F.col("day").alias("table_date"), "growth", (F.lit(float(base)) * F.exp(F.sum(F.log("growth")).over(so_far))).alias("level"), "n_members")


def daily_returns(daily: DataFrame) -> DataFrame:
    """(day, ticker, change): price to the price on the previous table day, less 1, where both are usable."""
    days = previous_days(daily)
    order = Window.partitionBy("ticker").orderBy("day")
    known = daily.where("price IS NOT NULL").select("day", "ticker", "price", F.lag("day").over(order).alias("old_day"), F.lag("price").over(order).alias("old"))
    return known.join(F.broadcast(days), "day").where("old_day = baseline_day").select("day", "ticker", (F.col("price") / F.col("old") - 1).alias("change"))


def risk_profile(daily: DataFrame, tickers: DataFrame) -> DataFrame:
    """(ticker, n_returns, volatility, beta): how strongly a ticker's price swings, and how far it follows the market."""
    market = market_index(daily, tickers.limit(0)).select(F.col("table_date").alias("day"), (F.col("growth") - 1).alias("market"))
    several, moves = F.count("change") > 1, F.min("market") < F.max("market")
    return daily_returns(daily).join(F.broadcast(market), "day").groupBy("ticker").agg(
        F.count("change").alias("n_returns"), F.when(several, F.stddev_samp("change")).alias("volatility"),
        F.when(several & moves, F.covar_samp("change", "market") / F.nullif(F.var_samp("market"), F.lit(0.0))).alias("beta"))


def correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(Pearson correlation, days both have) of each row of `a` with each of `b`; NaN marks days without a return.

    Where the returns of either do not vary over the common days, the correlation is NaN.
    """
    has_a, has_b = ~np.isnan(a), ~np.isnan(b)
    # Shifting each row by its mean changes no correlation and keeps the sums small.
    x, y = (np.where(has, m - np.nanmean(m, axis=1, keepdims=True), 0) for has, m in ((has_a, a), (has_b, b)))
    n = has_a.astype(float) @ has_b.T
    sum_x, sum_y = x @ has_b.T, has_a @ y.T
    square_x, square_y = (x * x) @ has_b.T, has_a @ (y * y).T
    spread_x, spread_y = n * square_x - sum_x**2, n * square_y - sum_y**2
    varies = (spread_x > 1e-12 * n * square_x) & (spread_y > 1e-12 * n * square_y) & (square_x > 1e-28) & (square_y > 1e-28)
    with np.errstate(all="ignore"):
        return np.where(varies, (n * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y), np.nan), n.astype(np.int64)


def _peer_finder(n_peers: int, min_days: int):
    def find(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        returns = np.array(table["returns"].to_pylist(), float).reshape(len(asks), -1)
        names = np.array(table["ticker"].to_pylist(), object)
        own, others = names[asks], names[~asks]
        found = {"ticker": [], "peer": [], "correlation": [], "n_days": []}
        if len(own) and len(others):
            r, n = correlations(returns[asks], returns[~asks])
            r[(n < min_days) | (own[:, None] == others)] = np.nan
            by_name = np.argsort(others.astype(str), kind="stable")
            for i, name in enumerate(own):
                best = by_name[np.argsort(-r[i, by_name], kind="stable")][:n_peers]
                best = best[~np.isnan(r[i, best])]
                for key, values in (("ticker", [name] * len(best)), ("peer", others[best]), ("correlation", r[i, best]), ("n_days", n[i, best])):
                    found[key].extend(values)
        return pa.table([pa.array(found["ticker"], pa.string()), pa.array(found["peer"], pa.string()),
                         pa.array(found["correlation"], pa.float64()), pa.array(found["n_days"], pa.int64())], names=list(found))
    return find


def correlated_peers(daily: DataFrame, n_peers: int = 5, min_days: int = 20) -> DataFrame:
    """(ticker, peer_rank, peer, correlation, n_days): the tickers whose returns move most closely with each one's.

    Returns are laid out as one array per ticker, and blocks of tickers are compared by matrix products.
    """
    days = [r.day for r in daily.select("day").distinct().orderBy("day").collect()]
    held = daily_returns(daily).groupBy("ticker").agg(F.map_from_entries(F.collect_list(F.struct("day", "change"))).alias("by_day"))
    rows = held.select("ticker", F.transform(F.array(*map(F.lit, days)).cast("array<date>"), lambda d: F.try_element_at("by_day", d)).alias("returns"))
    blocks = max(1, -(-rows.count() // BLOCK_TICKERS))
    block = F.pmod(F.xxhash64("ticker"), F.lit(blocks))
    each = F.sequence(F.lit(0), F.lit(blocks - 1))
    asks = rows.select(F.explode(F.transform(each, lambda i: block * blocks + i)).alias("cell"), F.lit(True).alias("asks"), "ticker", "returns")
    others = rows.select(F.explode(F.transform(each, lambda i: i * blocks + block)).alias("cell"), F.lit(False).alias("asks"), "ticker", "returns")
    found = asks.unionByName(others).groupBy("cell").applyInArrow(_peer_finder(n_peers, min_days), "ticker string, peer string, correlation double, n_days long")
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer"))
    return found.withColumn("peer_rank", rank).where(F.col("peer_rank") <= n_peers).select("ticker", "peer_rank", "peer", "correlation", "n_days")


def revision_history(dated: DataFrame, attributes: list[str]) -> DataFrame:
    """Each successive version of a day's quote with the time it held, NaN read as null.

    `dated` has capture_date, ticker, file_written_at, object_key and the attributes. Rows that repeat the version before add nothing.
    """
    kinds = dict(dated.dtypes)
    clean = dated.select("capture_date", "ticker", "file_written_at", "object_key",
                         *(F.nanvl(c, F.lit(None).cast("double")).alias(c) if kinds[c] == "double" else c for c in attributes))
    moments = clean.groupBy("capture_date", "ticker", "file_written_at").agg(F.max_by(F.struct("object_key", *attributes), "object_key").alias("row"))
    order = Window.partitionBy("capture_date", "ticker").orderBy("file_written_at")
    version = F.struct(*(F.col(f"row.{c}").alias(c) for c in attributes))
    changed = moments.withColumn("version", version).withColumn("before", F.lag("version").over(order)).where(~F.col("version").eqNullSafe(F.col("before")))
    return changed.select("capture_date", "ticker", F.row_number().over(order).alias("revision"), F.col("file_written_at").alias("valid_from"),
                          F.lead("file_written_at").over(order).alias("valid_to"), "row.*")
