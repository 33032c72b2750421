"""Near-duplicate groups by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; a bit is set when more than half of the text's shingle hashes
set it. Texts link when their fingerprints differ in at most three bits, and groups are
what links connect.

Links are found among distinct fingerprints. A vantage-point tree, laid out on a bounded
sample, deals all of them into shards by their distance to pivots. By the triangle bound
two linked fingerprints are nearly as far from any pivot, so only those near a boundary
are copied to the shards beyond it. Of three differing bits, one half of the fingerprint
holds at most one; so two trees are used, one for each half, whose boundaries are one bit
wide there instead of three. The pairs found are exact, whatever the sample was.

Null texts count as empty; texts without words have fingerprint zero and link like others.
Ids are integers; a row without an id belongs to its group but names none. Rows that share
an id count as one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.components import connected_components
from quotelake.llm.text import texts, with_row_key
from quotelake.tables import read_table, shared_dir
from quotelake.workers import ship_package_by_value

ship_package_by_value()

MAX_BITS = 3

#: Seed of the shingles' XXH64.
SEED = 42

#: Fingerprints that lay out the tree, and those a shard compares directly.
SAMPLE = 20_000
LEAF = 2_000

LOW_HALF, HIGH_HALF, ALL = 0x00000000FFFFFFFF, 0xFFFFFFFF00000000, 0xFFFFFFFFFFFFFFFF


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the lower-cased UTF-8 text over runs of `shingle_words` words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # both touch ASCII only
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:n - 1] + 1).tolist()]
    stops = ends[len(words) - n:].tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    counts = bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def _fingerprinter(shingle_words: int):
    def run(batches):
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1).cast(pa.binary())], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])
    return run


def distances(points: np.ndarray, pivot, mask: int = ALL) -> np.ndarray:
    return np.bitwise_count((points ^ pivot) & np.uint64(mask))


def choose_split(points: np.ndarray, half: int, max_bits: int):
    """(pivot, mask, width, bound) that copies and unbalances least, or None if nothing divides the points.

    Linked points differ by at most `max_bits` // 2 within `half`, and by `max_bits` overall.
    """
    best, least = None, 0.9
    for pivot in points[np.linspace(0, len(points) - 1, 3).astype(int)]:
        for mask, width in ((half, max_bits // 2), (ALL, max_bits)):
            d = distances(points, pivot, mask)
            bound = int(np.median(d))
            for t in (bound - 1, bound):
                inner, outer = np.mean(d <= t + width), np.mean(d > t - width)
                if max(inner, outer) < least:
                    best, least = (pivot, mask, width, t), max(inner, outer)
    return best


def build_tree(points: np.ndarray, half: int, max_bits: int, leaf: float):
    """Nested (split, inner, outer) down to None, for shards of about `leaf` of the given points."""
    split = choose_split(points, half, max_bits) if len(points) > leaf else None
    if split is None:
        return None
    pivot, mask, _, bound = split
    inner = distances(points, pivot, mask) <= bound
    return split, build_tree(points[inner], half, max_bits, leaf), build_tree(points[~inner], half, max_bits, leaf)


def route(tree, points: np.ndarray, home: np.ndarray, path: int = 1):
    """Yield (shard, places in `points`, whether each is at home there).

    A point's home is one shard. It is also sent to each shard beyond the outer side of a
    boundary near it, to meet the points at home there.
    """
    stack = [(tree, np.arange(len(points)), home, path)]
    while stack:
        node, at, own, path = stack.pop()
        if not len(at):
            continue
        if node is None:
            yield path, at, own
            continue
        (pivot, mask, width, bound), inner, outer = node
        d = distances(points[at], pivot, mask).astype(int)
        go_in = np.where(own, d <= bound, d <= bound + width)
        go_out = d > bound - width
        stack.append((inner, at[go_in], own[go_in], 2 * path))
        stack.append((outer, at[go_out], (own & (d > bound))[go_out], 2 * path + 1))


def link(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each point, the place of its group's first point: groups are what links within `points` connect."""
    root = np.arange(len(points))
    left = np.arange(len(points))
    while len(left):
        first, frontier, left = left[0], [left[0]], left[1:]
        while frontier and len(left):
            near = distances(points[left], points[frontier.pop()]) <= max_bits
            if near.any():
                root[left[near]] = first
                frontier += left[near].tolist()
                left = left[~near]
    return root


def _router(trees, max_bits: int):
    def run(batches):
        for batch in batches:
            points = batch.column(0).to_numpy().view(np.uint64)
            for tree_no, (_, tree) in enumerate(trees.value):
                for path, at, own in route(tree, points, np.ones(len(points), bool)):
                    taken = batch.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([f"{tree_no}:{path:x}"] * len(at), pa.string()), *taken.columns, pa.array(own)],
                        names=["shard", "fingerprint", "node", "home"])
    return run


def _linker(trees, max_bits: int):
    def run(key, table):
        half = trees.value[int(key[0].as_py().split(":")[0])][0]
        points, nodes = table["fingerprint"].to_numpy().view(np.uint64), table["node"].to_numpy()
        edges = [np.empty((0, 2), np.int64)]
        # A shard that outgrew the sample's estimate is divided further in the same way.
        tree = build_tree(points, half, max_bits, LEAF)
        for _, at, _ in route(tree, points, table["home"].to_numpy(zero_copy_only=False)):
            root = link(points[at], max_bits)
            linked = np.flatnonzero(root != np.arange(len(root)))
            edges.append(np.column_stack((nodes[at[linked]], nodes[at[root[linked]]])))
        found = np.unique(np.concatenate(edges), axis=0)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})
    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) per row; the component is the smallest id that links reach."""
    shared_dir(docs.sparkSession)
    prints = (texts(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
              .mapInArrow(_fingerprinter(shingle_words), "doc_id long, fingerprint long").checkpoint())
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    nodes = distinct.where("node is not null")
    total = nodes.count()
    sample = np.array([r[0] for r in nodes.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).collect()],
                      np.int64).view(np.uint64)
    leaf = max(8, LEAF * len(sample) / max(total, 1))
    trees = docs.sparkSession.sparkContext.broadcast(
        [(half, build_tree(sample, half, max_bits, leaf)) for half in (LOW_HALF, HIGH_HALF)])
    edges = (nodes.mapInArrow(_router(trees, max_bits), "shard string, fingerprint long, node long, home boolean")
             .groupBy("shard").applyInArrow(_linker(trees, max_bits), "a long, b long"))
    groups = (distinct.join(connected_components(edges), "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The input rows, columns unchanged, with one document left of each group: that of the smallest id.

    Rows without an id take part by their texts, and stay where their group has no row with one.
    """
    rows = with_row_key(docs, id_col, text_col)
    stay = near_duplicate_groups(rows, shingle_words, max_bits, "key").where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return rows.join(stay, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
