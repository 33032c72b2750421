"""Jobs over landed raw snapshot rows: scans, renames, stamps and current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.coerce import coerce_string as coerce_text
from quotelake.functions.quotes import intraday_range as range_of
from quotelake.jobs.sql_parts import CURRENT_ROWS_SQL, capture_date_sql, nan_null_sql
from quotelake.operators import snapshots as snap
from quotelake.sources.raw import landed_rows
from quotelake.tables import read_table

RAW_COLUMNS = [f.name for f in schemas.RAW_SNAPSHOT.fields]


def raw_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed raw row with the declared raw schema, NaN kept."""
    return landed_rows(spark, tables_dir)


RAW_SCAN_SQL = "SELECT * FROM raw_snapshots"


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with their published column names; other columns pass through."""
    return snap.rename_columns(read_table(spark, tables_dir, "raw_snapshots"))


RENAME_COLUMNS_SQL = """
SELECT object_key, file_written_at, ticker, longName AS nome_completo, sector AS setor,
       marketCap AS capitalizao_mercado, volume, quoteType AS tipo_acao,
       regularMarketPrice AS preco_mercado, open AS abertura, dayLow AS minimo_dia, dayHigh AS maximo_dia
FROM raw_snapshots
"""


def stamp_partition_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows stamped with zero-padded capture-day texts and the ticker as text."""
    raw = snap.with_capture_date(read_table(spark, tables_dir, "raw_snapshots").select("object_key", "ticker"))
    return snap.stamp_partition_columns(raw).select("object_key", "ticker", *schemas.DAY_KEYS)


STAMP_PARTITION_COLUMNS_SQL = f"""
SELECT object_key, ticker, strftime(d, '%Y') AS dat_ano_rffc, strftime(d, '%m') AS dat_mes_rffc,
       strftime(d, '%d') AS dat_dia_rffc
FROM (SELECT *, {capture_date_sql()} AS d FROM raw_snapshots)
"""


def intraday_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw quote's high minus low, unfilled and unvalidated."""
    raw = read_table(spark, tables_dir, "raw_snapshots")
    return raw.select("object_key", "ticker", range_of(F.col("dayHigh"), F.col("dayLow")).alias("delta_variacao_do_dia"))


INTRADAY_RANGE_SQL = f"""
SELECT object_key, ticker, {nan_null_sql('dayHigh')} - {nan_null_sql('dayLow')} AS delta_variacao_do_dia
FROM raw_snapshots
"""


def coerce_string(spark: SparkSession, tables_dir: str, null_as: str | None = "None") -> DataFrame:
    """The three descriptive raw columns as the published table stores them ('None' for NULL)."""
    raw = read_table(spark, tables_dir, "raw_snapshots")
    return raw.select("object_key", "ticker",
                      coerce_text(F.col("longName"), null_as).alias("nome_completo"),
                      coerce_text(F.col("sector"), null_as).alias("setor"),
                      coerce_text(F.col("quoteType"), null_as).alias("tipo_acao"))


COERCE_STRING_SQL = """
SELECT object_key, ticker, coalesce(longName, 'None') AS nome_completo,
       coalesce(sector, 'None') AS setor, coalesce(quoteType, 'None') AS tipo_acao
FROM raw_snapshots
"""


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows renamed, stamped with their capture day and conformed to the refined file layout."""
    source = {v: k for k, v in schemas.RENAMES.items()}
    required = [source.get(f.name, f.name) for f in schemas.RAW_CONFORMED.fields if f.name not in schemas.DAY_KEYS]
    raw = snap.with_capture_date(landed_rows(spark, tables_dir, required=["object_key", *required]))
    stamped = snap.stamp_partition_columns(snap.rename_columns(raw))
    return snap.conform_schema(stamped, schemas.RAW_CONFORMED)


CONFORM_SCHEMA_SQL = f"""
SELECT longName AS nome_completo, sector AS setor, CAST(marketCap AS DOUBLE) AS capitalizao_mercado,
       quoteType AS tipo_acao, {nan_null_sql('regularMarketPrice')} AS preco_mercado,
       {nan_null_sql('open')} AS abertura, {nan_null_sql('dayLow')} AS minimo_dia,
       {nan_null_sql('dayHigh')} AS maximo_dia,
       strftime(d, '%Y') AS dat_ano_rffc, strftime(d, '%m') AS dat_mes_rffc, strftime(d, '%d') AS dat_dia_rffc,
       ticker
FROM (SELECT *, {capture_date_sql()} AS d FROM raw_snapshots)
"""


def dedup_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw row per (capture day, ticker): the one from the most recently landed file."""
    cur = snap.current_rows(read_table(spark, tables_dir, "raw_snapshots"))
    return cur.select("capture_date", "ticker", *[c for c in RAW_COLUMNS if c != "ticker"])


DEDUP_KEEP_LAST_SQL = f"""
SELECT capture_date, ticker, object_key, file_written_at, longName, sector, marketCap, volume, quoteType,
       regularMarketPrice, open, dayLow, dayHigh
FROM ({CURRENT_ROWS_SQL})
"""


def keyed_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed raw quotes and stored refined quotes stacked by column name, tagged by source."""
    from quotelake.operators.union import keyed_union as stack

    raw = snap.rename_columns(read_table(spark, tables_dir, "raw_snapshots"))
    refined = read_table(spark, tables_dir, "refined_quotes")
    cols = ["ticker", "object_key", "nome_completo", "preco_mercado", "abertura", "minimo_dia", "maximo_dia",
            "delta_variacao_dia_anterior"]
    return stack({"raw": raw, "refined": refined}, "source").select("source", *cols)


KEYED_UNION_SQL = """
SELECT 'raw' AS source, ticker, object_key, longName AS nome_completo, regularMarketPrice AS preco_mercado,
       open AS abertura, dayLow AS minimo_dia, dayHigh AS maximo_dia, CAST(NULL AS DOUBLE) AS delta_variacao_dia_anterior
FROM raw_snapshots
UNION ALL
SELECT 'refined', ticker, NULL, nome_completo, preco_mercado, abertura, minimo_dia, maximo_dia,
       delta_variacao_dia_anterior
FROM refined_quotes
"""
