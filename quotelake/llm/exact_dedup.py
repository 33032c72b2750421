"""Exact de-duplication that survives a text making up a large share of the corpus.

Texts are equal when they are identical after every run of ASCII white space is
replaced by one space; their SHA-256 digest stands for them. A Misra-Gries style
frequent-items sketch names the digests that may be frequent, an exact count
verifies them, and the verified winners (at most `max_frequent` rows) are broadcast
so that their copies are settled where they are read. All other digests, none of
them frequent, take the ordinary shuffle.

Null texts count as empty. Of equal texts the row with the smallest id stays, null
ids last. Rows that repeat an id and its text are copies like any others: one stays.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from quotelake.llm.text import SPACES, texts
from quotelake.tables import read_table, shared_dir

#: Counters of the frequent-items sketch: any digest above about N / COUNTERS rows is found.
COUNTERS = 8192


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text with white-space runs collapsed."""
    return F.sha2(F.regexp_replace(text, SPACES, " "), 256)


def frequent_winners(digests: DataFrame, max_frequent: int = 1000) -> DataFrame:
    """Of (doc_id, row_no, digest): the frequent digests with their exact size and first row (at most `max_frequent` rows)."""
    sketch = digests.agg(F.expr(f"approx_top_k(digest, {max_frequent}, {COUNTERS})").alias("top"))
    candidates = (sketch.select(F.explode("top").alias("t"))
                  .where("t.count > 1").select(F.col("t.item").alias("digest")))
    return digests.join(F.broadcast(candidates), "digest").groupBy("digest").agg(*_first_and_size())


def _order() -> Column:
    """Sorts rows by id, null ids last, ties by position."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_no")


def _first_and_size() -> list[Column]:
    return [F.min(_order()).alias("first"), F.count(F.lit(1)).alias("group_size")]


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256."""
    shared_dir(docs.sparkSession)
    digests = (texts(docs, id_col, text_col)
               .select("doc_id", text_digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("row_no"))
               .checkpoint())
    known = digests.join(F.broadcast(frequent_winners(digests)), "digest", "left")
    everyone = W.partitionBy("digest")
    rare = known.where("first is null").select(
        "digest", "doc_id", "row_no", F.min(_order()).over(everyone).alias("first"),
        F.count(F.lit(1)).over(everyone).alias("group_size"))
    frequent = known.where("first is not null").select(*rare.columns)
    return frequent.unionByName(rare).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row_no") == F.col("first.row_no")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows, columns unchanged, with one row left of each group of equal texts.

    Copies of frequent texts are dropped before the shuffle; only the first row of
    each such text travels with the rest.
    """
    shared_dir(docs.sparkSession)
    keyed = texts(docs, id_col, text_col, whole_row=True).select("doc_id", text_digest(F.col("text")).alias("digest"), "row")
    narrow = keyed.select("doc_id", "digest", F.lit(0).alias("row_no")).checkpoint()
    winners = frequent_winners(narrow).select("digest", F.col("first.doc_id").alias("keep_id"), F.lit(True).alias("frequent"))
    survivors = (keyed.join(F.broadcast(winners), "digest", "left")
                 .where(F.col("frequent").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))))
    place = F.row_number().over(W.partitionBy("digest").orderBy(F.col("doc_id").asc_nulls_last()))
    return survivors.select("row", place.alias("place")).where("place = 1").select("row.*")


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat the text of another, and which copy stays."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"))


DOCUMENT_DUPLICATES_SQL = r"""
WITH d AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
