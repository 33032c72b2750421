"""Auditing stored refined rows against their own stored prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.quotes import intraday_range, price_change
from quotelake.plans.refine import stored_day_prices
from quotelake.schemas import DAY_KEYS, LEAF_KEYS


def _disagrees(stored, expected, tol: float = 1e-9):
    one_null = stored.isNull() != expected.isNull()
    far = F.abs(stored - expected) > F.lit(tol) * F.greatest(F.lit(1.0), F.abs(expected))
    return one_null | F.coalesce(far, F.lit(False))


def delta_audit(refined: DataFrame) -> DataFrame:
    """Distinct stored rows whose stored change or range disagrees with what their prices give.

    The expected change uses the ticker's greatest non-null price on the previous
    stored day (days ordered as text); 0.0 when there is none.
    """
    day = F.struct(*DAY_KEYS)
    days = refined.select(day.alias("d")).distinct().withColumn("p", F.lag("d").over(Window.orderBy("d")))
    prices = stored_day_prices(refined).select(F.struct(*DAY_KEYS).alias("p"), "ticker", "stored_price")
    rows = refined.distinct().withColumn("d", day)
    expected = (rows.join(F.broadcast(days), "d").join(prices, ["p", "ticker"], "left")
                .withColumn("expected_change", price_change(F.col("preco_mercado"), F.col("stored_price")))
                .withColumn("expected_range", intraday_range(F.col("maximo_dia"), F.col("minimo_dia"))))
    bad = (_disagrees(F.col("delta_variacao_dia_anterior"), F.col("expected_change"))
           | _disagrees(F.col("delta_variacao_do_dia"), F.col("expected_range")))
    return expected.where(bad).select(
        *LEAF_KEYS, F.col("delta_variacao_dia_anterior").alias("stored_change"), "expected_change",
        F.col("delta_variacao_do_dia").alias("stored_range"), "expected_range")
