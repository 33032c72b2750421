"""Column functions and operators on small hand-built rows, odd values included."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quotelake.functions.coerce import coerce_string, text_to_bigint, text_to_double
from quotelake.functions.dates import path_date, resolve_ref_parts
from quotelake.functions.paths import form_decode, object_uri_split, partition_location, path_part, strict_path_part
from quotelake.functions.payload import object_entries
from quotelake.functions.symbols import strip_suffix
from quotelake.operators.deltas import with_price_change


def one(spark, col, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(col(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("symbol,ticker", [("ASAI3.SA", "ASAI3"), ("A.SAB.SA", "AB"), ("AAAA3", "AAAA3"),
                                           ("abcd3.sa", "abcd3.sa"), (None, None)])
def test_strip_suffix_removes_every_literal_occurrence(spark, symbol, ticker):
    assert one(spark, strip_suffix, symbol) == ticker


@pytest.mark.parametrize("text,number", [("1.5", 1.5), ("1e3", 1000.0), ("Infinity", math.inf), ("-Infinity", -math.inf),
                                         ("", None), ("N/A", None), ("1,5", None), ("NaN", None), (None, None),
                                         ("1.5d", None), ("12", 12.0)])
def test_text_to_double(spark, text, number):
    assert one(spark, text_to_double, text) == number


@pytest.mark.parametrize("text,number", [("412345678901", 412345678901), ("1.5e3", 1500), ("1.5", None),
                                         ("99999999999999999999", None), ("N/A", None)])
def test_text_to_bigint(spark, text, number):
    assert one(spark, text_to_bigint, text) == number


def test_coerce_string_null_as(spark):
    assert one(spark, lambda c: coerce_string(c), None) == "None"
    assert one(spark, lambda c: coerce_string(c, None), None) is None


@pytest.mark.parametrize("path,parts", [
    ("s3://raw/q/year=2024/month=01/day=31/f.parquet", ("2024", "01", "31")),
    ("s3://raw/day=5/month=9/year=2024/year=1999/f", ("2024", "9", "5")),
    ("s3://raw/fiscalyear=2024/month=01/day=31/f", (None, "01", "31")),
])
def test_path_parts(spark, path, parts):
    got = tuple(one(spark, lambda c, n=n: path_part(c, n), path) for n in ("year", "month", "day"))
    assert got == parts


def test_strict_path_part_fails_without_segment(spark):
    with pytest.raises(Exception):
        one(spark, lambda c: strict_path_part(c, "year"), "s3://raw/fiscalyear=2024/f")


def test_path_date_unpadded(spark):
    assert one(spark, path_date, "raw/year=2024/month=9/day=5/f") == dt.date(2024, 9, 5)


def test_object_uri_split(spark):
    df = spark.createDataFrame([("s3://raw/a/b.parquet",), ("bucketonly",)], "u string")
    b, k = object_uri_split(F.col("u"))
    assert [tuple(r) for r in df.select(b, k).collect()] == [("raw", "a/b.parquet"), ("bucketonly", None)]


def test_partition_location_normalises_root(spark):
    df = spark.createDataFrame([("2024", "01", "31", "AAAA3")], "y string, m string, d string, t string")
    loc = partition_location("s3://spec/t//", F.col("y"), F.col("m"), F.col("d"), F.col("t"))
    assert df.select(loc).first()[0] == "s3://spec/t/2024/01/31/AAAA3/"


def test_form_decode_keeps_undecodable_text(spark):
    # Made-up object keys for the test.
    assert one(spark, form_decode, "my+quotes/year%3D2024/f.parquet") == "my quotes/year=2024/f.parquet"
    assert one(spark, form_decode, "bad%key") == "bad%key"


def test_resolve_ref_parts(spark):
    df = spark.createDataFrame([("AUTO",), (" Auto ",), ("2020-05-05",), (None,)], "m string")
    y, m, d = resolve_ref_parts(F.col("m"), F.lit(dt.date(2025, 3, 4)), F.lit("raw/year=2024/month=01/day=31/f"))
    got = [tuple(r) for r in df.select(y, m, d).collect()]
    assert got == [("2025", "03", "04"), ("2024", "01", "31"), ("2024", "01", "31"), ("2024", "01", "31")]


def test_object_entries_keeps_repeats_order_and_source_text():
    # Made-up payload text for the test.
    got = object_entries('{"open": 1, "open": null, "x": NaN, "p": 12.50, "s": "a\\u00e3", "o": {"k": [1]}}')
    assert got == [("open", "1", "number"), ("open", None, "null"), ("x", "NaN", "number"),
                   ("p", "12.50", "number"), ("s", "aã", "text"), ("o", '{"k": [1]}', "other")]
    assert object_entries("{}") == []
    assert object_entries("[1]") is None
    assert object_entries('{"a": 1') is None


def test_golden_three_day_history(spark):
    """Changes against the table's previous day, not the ticker's previous row."""
    rows = [
        ("2024-01-30", "AAAA3", 10.0), ("2024-01-30", "BBBB4", 20.0), ("2024-01-30", "CCCC3", 30.0),
        ("2024-01-31", "AAAA3", 10.5), ("2024-01-31", "BBBB4", None), ("2024-01-31", "DDDD11", 5.0),
        ("2024-02-02", "AAAA3", 9.75), ("2024-02-02", "BBBB4", 22.0), ("2024-02-02", "CCCC3", 33.0),
        ("2024-02-02", "DDDD11", 5.25),
    ]
    df = spark.createDataFrame(rows, "day string, ticker string, price double").withColumn("day", F.to_date("day"))
    got = {(str(r.day), r.ticker): r.change for r in with_price_change(df).collect()}
    assert got[("2024-01-30", "AAAA3")] == 0.0
    assert got[("2024-01-31", "AAAA3")] == 0.5
    assert got[("2024-01-31", "BBBB4")] == 0.0
    assert got[("2024-01-31", "DDDD11")] == 0.0
    assert got[("2024-02-02", "AAAA3")] == -0.75
    assert got[("2024-02-02", "BBBB4")] == 0.0
    assert got[("2024-02-02", "CCCC3")] == 0.0
    assert got[("2024-02-02", "DDDD11")] == 0.25


def test_changes_do_not_depend_on_partitioning(spark):
    rows = [(f"2024-01-{d:02d}", f"T{t}", float(d * t)) for d in range(1, 8) for t in range(5) if (d + t) % 3]
    df = spark.createDataFrame(rows, "day string, ticker string, price double").withColumn("day", F.to_date("day"))
    a = sorted(tuple(r) for r in with_price_change(df.repartition(1)).collect())
    b = sorted(tuple(r) for r in with_price_change(df.repartition(7, "ticker")).collect())
    assert a == b


def test_wide_payloads_are_not_held_as_text_together():
    import tracemalloc

    import pyarrow as pa

    from quotelake.operators.payloads import _field_texts

    texts = pa.array([f'{{"open": {i}, "about": "{"x" * 4000}"}}' for i in range(5000)] + [None, "{}", "no object"])
    tracemalloc.start()
    try:
        found = _field_texts(texts, ["open", "sector"]).to_pylist()
        assert tracemalloc.get_traced_memory()[1] < 10e6  # the texts have 20 MB
    finally:
        tracemalloc.stop()
    assert found[7] == {"n_keys": 2, "open": "7", "sector": None} and [r["n_keys"] for r in found[-3:]] == [None, 0, None]
