"""Drawing the documents that look most like a target text collection, by importance resampling.

Texts are compared by hashed features: runs of one to three words, repeats counted, each in one
of `BUCKETS` buckets. A bucket's gain is the logarithm of how much more frequent its features are
in the target than in the corpus; a text's weight is the sum of its features' gains, looked up in
an array that every task holds. Adding Gumbel noise to the weights and taking the highest scores
draws without replacement with probabilities in proportion to the exponentiated weights.

The draw is a selection, not a sort: random rows serve as pivots, one exact count of the rows
between the pivots tells which gap holds the last winner, and the search goes on in that gap until
only a few keys are left. Then the winners alone are sorted and ranked, in as many tasks as it takes.

Null texts have no words, and a text without features weighs 0. A null id counts as empty text in the
noise and comes after all others in a tie. Repeated rows are scored one by one; where rows equal in id
and score stand at the end of the draw, as many of them are drawn as places are left. With an empty
target, all gains reflect the corpus alone. An empty table gives no rows.
"""

from __future__ import annotations

import math
import zlib
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.text import texts
from quotelake.tables import read_table, shared_dir
from quotelake.workers import ship_package_by_value

ship_package_by_value()

BUCKETS = 10_000
LONGEST_FEATURE = 3

#: Seed of the noise.
SEED = 42

#: Rows that split the candidates in one pass of the selection.
PIVOTS = 64

#: Lower-cases A-Z; of ASCII only letters and digits are kept, all else parts words.
_WORD_BYTES = bytes(ord(chr(b).lower()) if b < 0x80 and chr(b).isalnum() else b if b >= 0x80 else 0x20 for b in range(256))


def feature_buckets(text: bytes, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """(number of words, bucket of each feature) of a UTF-8 text."""
    words = text.translate(_WORD_BYTES).split()
    following = [b" " + w for w in words]
    sums = last = list(map(zlib.crc32, words))
    for n in range(1, LONGEST_FEATURE):
        last = list(map(zlib.crc32, islice(following, n, None), last))  # a checksum goes on where the shorter run's ended
        sums = sums + last
    return len(words), np.array(sums, np.int64) % buckets


def _feature_counter(buckets: int):
    def run(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                counts += np.bincount(feature_buckets(text.as_py(), buckets)[1], minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(counts[held], pa.int64())], names=["bucket", "n"])
    return run


def feature_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    rows = docs.select(F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(_feature_counter(buckets), "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row for each bucket at most
        counts[r.bucket] = r.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus frequency per bucket, each count raised by one."""
    n, all_s, all_t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_s + n) / ((s + 1) * (all_t + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigher(gains):
    def run(batches):
        table = gains.value
        for batch in batches:
            words, features, weights = [], [], []
            for text in batch.column(1).cast(pa.large_binary()):
                n, found = feature_buckets(text.as_py(), len(table))
                words.append(n)
                features.append(len(found))
                weights.append(int(table[found].sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in (words, features, weights))],
                                             names=["doc_id", "n_words", "n_features", "weight"])
    return run


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel draw that the id and the seed decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def kth_key(rows: DataFrame, k: int, seed: int = SEED):
    """The k-th row (from 1) of `rows` by their column `key`, a struct that sorts ascending; None if there are fewer.

    Each pass counts exactly how many keys lie before, at and between random pivots.
    """
    rows, count = rows.select("key"), rows.count()
    if not 1 <= k <= count:
        return None
    while True:
        few = count <= PIVOTS
        picked = rows if few else rows.orderBy(F.rand(seed)).limit(PIVOTS)
        pivots = sorted({tuple(r.key) for r in picked.collect()})
        kind = rows.schema["key"].dataType
        literals = [F.struct(*(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(p, kind.fields))) for p in pivots]
        # Twice the pivots before the key, and one more if the key is itself a pivot.
        place = F.aggregate(F.array(*literals), F.lit(0), lambda n, p: n + F.when(p < F.col("key"), 2).when(p == F.col("key"), 1).otherwise(0))
        sizes = {r.place: r["count"] for r in rows.groupBy(place.alias("place")).count().collect()}
        for at in sorted(sizes):
            if k <= sizes[at]:
                break
            k -= sizes[at]
        if at % 2:
            return literals[at // 2]
        rows, count, seed = rows.where(place == at), sizes[at], seed + 1


def with_rank(rows: DataFrame, name: str = "rank") -> DataFrame:
    """Number all rows from 1 in the order of their column `key`: sorted ranges, each starting where those before it end."""
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key").withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("at", 33)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))  # a row for each task
    numbered = ordered.withColumn("part", part).join(F.broadcast(starts), "part")
    return numbered.withColumn(name, F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1) + 1).drop("part", "start", "at")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text") -> DataFrame:
    """(doc_id, n_features, weight, score, rank) per row; `rank` is null for rows that were not drawn.

    Drawn are `percent` of the documents with at least `min_words` words, rounded down.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    gains = spark.sparkContext.broadcast(bucket_gains(feature_counts(docs, text_col), feature_counts(target, target_text_col)))
    rows = texts(docs, id_col, text_col)
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long"
    key = F.struct((-F.col("score")).alias("down"), F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"))
    scored = (rows.mapInArrow(_weigher(gains), schema).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id")))
              .withColumn("key", key).checkpoint())
    able = F.col("n_words") >= min_words
    places = scored.where(able).count() * percent // 100
    last = kth_key(scored.where(able), places)
    columns = ["doc_id", "n_features", "weight", "score"]
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    wins = able & (F.col("key") <= last)
    drawn = with_rank(scored.where(wins)).select(*columns, F.when(F.col("rank") <= places, F.col("rank")).alias("rank"))
    return drawn.unionByName(scored.where(~wins).select(*columns, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twentieth of the documents that is drawn towards the benchmark's wording, with all scores."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
