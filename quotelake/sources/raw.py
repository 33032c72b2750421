"""Raw snapshot files: read with the declared schema, including files whose types drift."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quotelake import schemas
from quotelake.functions.coerce import text_to_bigint, text_to_double
from quotelake.sinks.files import list_files
from quotelake.tables import arrow_filesystem, shared_dir
from quotelake.workers import ship_package_by_value

ship_package_by_value()


def raw_scan(spark: SparkSession, *paths: str, schema: T.StructType = schemas.RAW_SNAPSHOT,
             required=schemas.RAW_REQUIRED) -> DataFrame:
    """All rows of raw snapshot files read with an explicit schema (never inferred per file).

    Reading with a schema would fill a column that a file lacks with NULL, so every
    file's own footer is looked at first; one without a required column is an error.
    """
    for path in paths:
        lacking = files_lacking(spark, path, list(required))
        if lacking:
            raise ValueError(f"{path} lacks required columns: {lacking}")
    return spark.read.schema(schema).parquet(*paths)


def files_lacking(spark: SparkSession, path: str, required: list[str], at_most: int = 20) -> dict[str, list[str]]:
    """The first files at or below `path` whose footers lack some of the columns, each with what it lacks."""
    found = list_files(spark, path)
    if len(found) < 2:
        footers = {path: spark.read.parquet(path).columns}
    else:
        columns = spark.createDataFrame([(f,) for f in found], "path string").repartition(
            min(len(found), spark.sparkContext.defaultParallelism)).mapInPandas(_columns, "path string, columns array<string>")
        lacks = F.size(F.array_except(F.array(*map(F.lit, required)), "columns")) > 0
        footers = {r.path: r.columns for r in columns.where(lacks).limit(at_most).collect()}
    return {f: missing for f, columns in footers.items() if (missing := [c for c in required if c not in columns])}


def landed_rows(spark: SparkSession, tables_dir: str, required=schemas.RAW_REQUIRED) -> DataFrame:
    """Every landed raw row in `<tables_dir>/raw_snapshots.parquet`."""
    return raw_scan(spark, f"{tables_dir.rstrip('/')}/raw_snapshots.parquet", required=required)


def _cast_to(c, source: T.DataType, target: T.DataType):
    if isinstance(source, T.NullType):
        return F.lit(None).cast(target)
    if isinstance(target, T.LongType):
        if isinstance(source, T.StringType):
            return text_to_bigint(c)
        if isinstance(source, (T.DoubleType, T.FloatType, T.DecimalType)):
            return F.when(c == F.floor(c), c.try_cast("bigint"))
        return c.try_cast("bigint")
    if isinstance(target, T.DoubleType):
        if isinstance(source, T.StringType):
            return F.when(F.lower(c) == "nan", F.lit(float("nan"))).otherwise(text_to_double(c))
        return c.cast("double")
    return c.cast(target)


def _footer(path: str):
    import pyarrow.parquet as pq

    filesystem, inner = arrow_filesystem(path)
    return pq.read_schema(inner, filesystem=filesystem)


def _columns(batches):
    for pdf in batches:
        yield pdf.assign(columns=[_footer(p).names for p in pdf["path"]])


def _signatures(batches):
    for pdf in batches:
        yield pdf.assign(signature=[str(_footer(p).remove_metadata()) for p in pdf["path"]])


def footer_signatures(spark: SparkSession, files: list[str]) -> DataFrame:
    """(path, physical schema text) per file, read from Parquet footers inside tasks."""
    paths = spark.createDataFrame([(f,) for f in files], "path string")
    return paths.repartition(spark.sparkContext.defaultParallelism).mapInPandas(_signatures, "path string, signature string")


def _rows(schema: pa.Schema, at_once: int = 10_000):
    """The rows of the files whose paths come in; small files are gathered to larger batches."""
    def run(batches):
        import pyarrow.parquet as pq

        held, n = [], 0
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            filesystem, inner = arrow_filesystem(path)
            with filesystem.open_input_file(inner) as source:
                for part in pq.ParquetFile(source).iter_batches(at_once, columns=schema.names, use_threads=False):
                    held.append(pa.Table.from_batches([part]).select(schema.names).cast(schema))
                    n += part.num_rows
                    if n >= at_once:
                        yield from pa.concat_tables(held).combine_chunks().to_batches()
                        held, n = [], 0
        if held:
            yield from pa.concat_tables(held).combine_chunks().to_batches()
    return run


def read_drifting(spark: SparkSession, files: list[str], target: T.StructType = schemas.RAW_SNAPSHOT,
                  required=schemas.RAW_REQUIRED) -> DataFrame:
    """Read files whose physical column types differ into one table with `target`'s types.

    Files are grouped by their Parquet schema (read from the footers only); each
    group is read with its own schema, cast to the target and the groups
    are stacked by name. Extra columns are dropped, absent optional ones are NULL,
    and a file lacking a required column is an error.

    There may be a file for every few rows, so tasks open them; the driver looks at one of each group.
    """
    if not files:
        return spark.createDataFrame([], target)
    shared_dir(spark)
    signed = footer_signatures(spark, files).checkpoint()
    parts = []
    for group in signed.groupBy("signature").agg(F.min("path").alias("path")).collect():
        sch = spark.read.parquet(group.path).schema
        names = set(sch.fieldNames())
        paths = signed.where(F.col("signature") == group.signature).select("path")
        missing = [c for c in required if c not in names]
        if missing:
            raise ValueError(f"raw files lack required columns {missing}: {sorted(r.path for r in paths.collect())}")
        held = T.StructType([f for f in sch.fields if f.name in target.fieldNames()])
        df = paths.mapInArrow(_rows(to_arrow_schema(held)), held)
        cols = []
        for f in target.fields:
            if f.name in names:
                cols.append(_cast_to(F.col(f"`{f.name}`"), sch[f.name].dataType, f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
