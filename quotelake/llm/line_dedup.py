"""Removing passages that repeat across a corpus, by runs of lines.

Two kinds of runs are compared. The first finds every repeated passage of `long_line` words or
more, wherever it stands: from each line on, and up to each line, the shortest run that holds
so many words. Where such a run ends depends on its own lines only, so equal passages have
equal runs, and together these cover the whole passage. The second is content-defined chunks
of two lines or more, which may hold fewer words: a rolling hash over each line's hash and the
one before it decides where a chunk ends, so that an insertion moves no boundary but those
next to it.

Runs are equal when the SHA-256 digests of their bytes are. The first one, by document id and
place, stays and the lines of the others are removed from their texts. A run that overlaps its
own first copy loses only the lines after that copy.

Null texts stay null; texts without any repeated run stay as they are. A text may end up
empty. Lines without words at either end of a passage do not belong to it. Rows are identified
by their id: rows that share one lose the same lines.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.text import texts
from quotelake.tables import read_table
from quotelake.workers import ship_package_by_value

ship_package_by_value()

#: Words from which a run of lines, or a single one, is a passage.
LONG_LINE = 50


def runs_of(text: bytes, long_line: int) -> set[tuple[int, int]]:
    """(first line, line after the last) of each run that may be removed when repeated."""
    from xxhash import xxh64_intdigest

    lines = text.split(b"\n")
    words = [len(line.split()) for line in lines]
    worded = [i for i, n in enumerate(words) if n]
    sums = [0, *accumulate(words[i] for i in worded)]
    spans = [(a, bisect_left(sums, n + long_line)) for a, n in enumerate(sums)]
    spans += [(bisect_right(sums, n - long_line) - 1, b) for b, n in enumerate(sums)]
    found = {(worded[a], worded[b - 1] + 1) for a, b in spans if a >= 0 and b < len(sums)}
    start, before = 0, 0

    def close(end: int) -> None:
        if end - start > 1 and any(words[start:end]):
            found.add((start, end))

    for i, line in enumerate(lines):
        if words[i] >= long_line:
            close(i)
            start, before = i + 1, 0
            continue
        here = xxh64_intdigest(line)
        if i > start and (before * 31 + here) >> 7 & 1:
            close(i + 1)
            start = i + 1
        before = here
    close(len(lines))
    return found


def _lister(long_line: int):
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(at, 1000), []
                for i, text in enumerate(part.column(1).cast(pa.binary())):
                    text = text.as_py()
                    begins = [0, *accumulate(len(line) + 1 for line in text.split(b"\n"))]
                    rows += [(i, a, b - a, sha256(text[begins[a]:begins[b] - 1]).digest()) for a, b in runs_of(text, long_line)]
                places, first, n, digest = zip(*rows) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(places, pa.int64())), pa.array(first, pa.int32()), pa.array(n, pa.int32()),
                     pa.array(digest, pa.binary())], names=["doc_id", "first_line", "n_lines", "digest"])
    return run


def repeated_chunks(docs: DataFrame, long_line: int = LONG_LINE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, first_line, n_lines) of every run of lines that an earlier place in the corpus already holds."""
    rows = texts(docs, id_col, text_col)
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, first_line int, n_lines int, digest binary"
    runs = rows.mapInArrow(_lister(long_line), schema)
    groups = (runs.groupBy("digest").agg(F.min(F.struct("doc_id", "first_line")).alias("stays"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1").select("digest", "stays"))
    own_copy_ends = F.when(F.col("doc_id") == F.col("stays.doc_id"), F.col("stays.first_line") + F.col("n_lines"))
    begins = F.greatest("first_line", own_copy_ends)  # greatest() skips nulls
    return (runs.join(groups, "digest").where(F.struct("doc_id", "first_line") != F.col("stays"))
            .select("doc_id", begins.alias("first_line"), (F.col("first_line") + F.col("n_lines") - begins).alias("n_lines")))


def remove_repeated_chunks(docs: DataFrame, long_line: int = LONG_LINE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, removed_lines) per row: the text without runs of lines that repeat earlier ones."""
    lines = F.sequence("first_line", F.col("first_line") + F.col("n_lines") - 1)
    removed = repeated_chunks(docs, long_line, id_col, text_col).groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list(lines))).alias("gone"))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(removed, "doc_id", "left").withColumn(
        "lines", F.when(F.col("gone").isNotNull(), F.split("text", "\n", -1)))
    # A set difference of line numbers takes time in proportion to the text, unlike a search in `gone` for each line.
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    return rows.select("doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(text).alias("text"),
                       F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document already has."""
    return remove_repeated_chunks(read_table(spark, tables_dir, "documents"))
