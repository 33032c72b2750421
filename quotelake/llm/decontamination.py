"""Finding benchmark items inside documents by greedy string tiling.

A document and a test item are compared as word sequences. Runs of `min_match` words that
both hold are the seeds that bring them together; then the longest common run of words not
yet covered is marked on both sides, again and again, until none of `min_match` words is
left. Lengths are searched with running Karp-Rabin hashes, and each match is compared word
by word before it counts. The share of the item's words so covered is its coverage, which
stays high when its sentences appear in another order.

Items go to the tasks in blocks of at most `block_words` words, so that memory is bounded
whatever the size of the benchmark; every block meets every document. Documents never move.

Words are lower-cased and stripped of ASCII punctuation. Null and empty texts, and items of fewer
than `min_match` words, match nothing. Repeated items and documents match once per row.
"""

from __future__ import annotations

from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.text import plain_words, texts, with_row_key
from quotelake.tables import read_table
from quotelake.workers import ship_package_by_value

ship_package_by_value()

#: Words of the shortest run that counts, and the share of an item's words that makes a document contaminated.
MIN_MATCH = 5
MIN_COVERAGE = 0.5

#: Words of test items sent to the tasks at once.
BLOCK_WORDS = 2_000_000

#: Odd, so that it can be undone modulo 2^64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def running_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes, modulo 2^64, of all runs of `length` ids."""
    n = len(ids)
    if n < length:
        return np.empty(0, np.uint64)
    up, down = (np.cumprod(np.full(n + 1, b, np.uint64)) * np.uint64(pow(b, -1, 1 << 64)) for b in (BASE, BASE_INVERSE))
    mixed = (ids.astype(np.uint64) + np.uint64(7)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed * up[:n], dtype=np.uint64)))
    return (sums[length:] - sums[:-length]) * down[: n - length + 1]


def _free_runs(marked: np.ndarray, length: int) -> np.ndarray:
    """Whether each run of `length` words is free of marks."""
    sums = np.concatenate(([0], np.cumsum(marked)))
    return sums[length:] == sums[:-length]


def tile(item: np.ndarray, text: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in item, start in text, length), longest first; negative ids never match."""
    in_item, in_text, tiles = item < 0, text < 0, []

    def common(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        a, b = running_hashes(item, length), running_hashes(text, length)
        at_a, at_b = np.flatnonzero(_free_runs(in_item, length)) if len(a) else [], np.flatnonzero(_free_runs(in_text, length)) if len(b) else []
        a, b = a[at_a], b[at_b]
        keep_a, keep_b = np.isin(a, b), np.isin(b, a)
        return a[keep_a], np.asarray(at_a, np.int64)[keep_a], b[keep_b], np.asarray(at_b, np.int64)[keep_b]

    longest = min(len(item), len(text))
    while longest >= min_match:
        low, high = min_match - 1, longest  # a common run of some length holds one of every shorter length
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(common(middle)[0]) else (low, middle - 1)
        if low < min_match:
            break
        hashes_a, at_a, hashes_b, at_b = common(low)
        places: dict[int, list[int]] = {}
        for h, j in zip(hashes_b.tolist()[::-1], at_b.tolist()[::-1]):
            places.setdefault(h, []).append(j)
        for h, i in zip(hashes_a.tolist(), at_a.tolist()):
            free = places.get(h, [])
            while free and not in_item[i:i + low].any():
                j = free.pop()
                if not in_text[j:j + low].any() and np.array_equal(item[i:i + low], text[j:j + low]):
                    in_item[i:i + low] = in_text[j:j + low] = True
                    tiles.append((i, j, low))
        longest = low - 1
    return tiles


class Benchmark:
    """One block of test items, indexed by the hashes of their seeds."""

    def __init__(self, items: list[tuple[object, str]], min_match: int):
        self.min_match = min_match
        in_words = [plain_words(text) for _, text in items]
        self.names = [name for name, _ in items]
        self.ids = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(in_words)))}
        self.items = [np.array([self.ids[w] for w in words], np.int64) for words in in_words]
        seeds = [running_hashes(item, min_match) for item in self.items]
        owner = np.repeat(np.arange(len(items)), [len(s) for s in seeds])
        flat = np.concatenate([*seeds, np.empty(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        self.seeds, self.owner = flat[order], owner[order]

    def matches(self, text: str, min_coverage: float):
        """(item, its words, covered words, spans in the text's words) of every item covered enough."""
        words = plain_words(text)
        ids = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        known = _free_runs(ids < 0, self.min_match) if len(ids) >= self.min_match else np.empty(0, bool)
        if not known.any():
            return
        at = np.flatnonzero(known)
        hashes = running_hashes(ids, self.min_match)[at]
        left, right = (np.searchsorted(self.seeds, hashes, side) for side in ("left", "right"))
        shared = right > left
        if not shared.any():
            return
        at, spans = at[shared], set(zip(left[shared].tolist(), right[shared].tolist()))
        candidates = sorted({int(o) for a, b in spans for o in np.unique(self.owner[a:b])})
        # Only words within shared seeds can be tiled; one word that matches nothing stands for each gap.
        covered = np.zeros(len(ids) + 1, np.int64)
        np.add.at(covered, at, 1)
        np.add.at(covered, at + self.min_match, -1)
        kept = np.flatnonzero(np.cumsum(covered[:-1]) > 0)
        gaps = np.flatnonzero(np.diff(kept) > 1) + 1
        short, place = np.insert(ids[kept], gaps, -1), np.insert(kept, gaps, -1)
        for c in candidates:
            tiles = tile(self.items[c], short, self.min_match)
            total = sum(length for *_, length in tiles)
            if total >= min_coverage * len(self.items[c]):
                yield c, len(self.items[c]), total, sorted((int(place[j]), length) for _, j, length in tiles)


def _finder(block, min_match: int, min_coverage: float, schema: pa.Schema):
    def find(batches):
        bench = Benchmark(block.value, min_match)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                rows += [(row, *m) for m in bench.matches(text.as_py(), min_coverage)]
            taken, items, n_words, n_covered, spans = zip(*rows) if rows else [[]] * 5
            columns = [batch.column(0).take(pa.array(taken, pa.int64())), pa.array([bench.names[i] for i in items], schema.field(1).type),
                       pa.array(n_words, pa.int32()), pa.array(n_covered, pa.int32()),
                       pa.array([[{"start": a, "length": b} for a, b in s] for s in spans], schema.field(4).type)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)
    return find


def _blocks(items, block_words: int):
    """The items in lists of at most `block_words` words (one item at least)."""
    block, size = [], 0
    for name, text in items:
        n = len(plain_words(text))
        if block and size + n > block_words:
            yield block
            block, size = [], 0
        block.append((name, text))
        size += n
    yield block


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH, min_coverage: float = MIN_COVERAGE,
                         block_words: int = BLOCK_WORDS, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id") -> DataFrame:
    """(doc_id, item_id, item_words, covered_words, spans, coverage) of every item that a document covers by `min_coverage`.

    `spans` are the tiles as (start, length) in the document's words.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    rows = texts(docs, id_col, text_col)
    items = texts(benchmark, item_col, text_col)
    out = (docs.sparkSession.createDataFrame([], "item_words int, covered_words int, spans array<struct<start int, length int>>").schema)
    schema = type(out)([rows.schema["doc_id"], type(out.fields[0])("item_id", items.schema["doc_id"].dataType), *out.fields])
    found = None
    for block in _blocks(((r.doc_id, r.text) for r in items.toLocalIterator()), block_words):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        part = rows.mapInArrow(_finder(shared, min_match, min_coverage, to_arrow_schema(schema)), schema)
        found = part if found is None else found.unionByName(part)
    return found.withColumn("coverage", F.col("covered_words") / F.col("item_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows, columns unchanged, that cover no test item by `min_coverage`; rows without an id are told apart by their texts."""
    rows, items = with_row_key(docs, id_col, text_col), benchmark.withColumnRenamed(text_col, "text")
    found = find_benchmark_items(rows, items, id_col="key", **options).select(F.col("doc_id").alias("key")).distinct()
    return rows.join(found, "key", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the share of the item that it covers."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
