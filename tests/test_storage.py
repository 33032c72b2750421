"""Writers and the catalog: appends keep earlier files, upserts keep untouched leaves, registration is idempotent."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake import schemas
from quotelake.jobs import snapshots, table
from quotelake.tables import new_work_dir


def _raw(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_FILE).withColumn("capture_date", F.lit(dt.date(2024, 1, 31)))


def _refined_rows(spark, rows):
    cols = ["preco_mercado", "dat_ano_rffc", "dat_mes_rffc", "dat_dia_rffc", "ticker"]
    return spark.createDataFrame(rows, "preco_mercado double, dat_ano_rffc string, dat_mes_rffc string, "
                                       "dat_dia_rffc string, ticker string").select(*cols)


def _published_rows(spark, rows):
    given = spark.createDataFrame(rows, "dat_dia_rffc string, ticker string, preco_mercado double")
    full = given.withColumns({"dat_ano_rffc": F.lit("2024"), "dat_mes_rffc": F.lit("02")})
    return full.select(*[F.col(f.name) if f.name in full.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schemas.REFINED.fields])


def test_files_without_a_required_column_fail(spark):
    path = new_work_dir(spark, "t-missing") + "/raw_snapshots.parquet"
    spark.createDataFrame([("k", "AAAA3", 1.0)], "object_key string, ticker string, dayHigh double").write.parquet(path)
    for job in (snapshots.raw_scan, snapshots.conform_schema, table.refine_snapshot):
        with pytest.raises(ValueError, match="dayLow"):
            job(spark, path.rsplit("/", 1)[0])


def test_every_raw_file_is_checked_for_every_column(spark, small_dir):
    folder = new_work_dir(spark, "t-columns")
    whole = spark.read.parquet(f"{small_dir}/raw_snapshots.parquet").coalesce(1)
    for lost, jobs in (("dayLow", (snapshots.raw_scan, snapshots.conform_schema, table.refine_snapshot)), ("sector", (snapshots.conform_schema,))):
        path = f"{folder}/{lost}/raw_snapshots.parquet"
        whole.write.parquet(path)
        assert snapshots.raw_scan(spark, f"{folder}/{lost}").count() == whole.count()
        whole.drop(lost).write.mode("append").parquet(path)
        for job in jobs:
            with pytest.raises(ValueError, match=lost):
                job(spark, f"{folder}/{lost}")
