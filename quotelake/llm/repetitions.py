"""Periodic runs of words inside texts: finding them, and keeping one period of each.

A run is a stretch of consecutive words in which words `period` apart are identical, that has no
smaller period, is at least two periods and `min_length` words long, and that no neighbouring
word extends.

Runs are found by uniting suffixes. Sort the text's suffixes; neighbours in that order share
their longest common prefixes (LCP). Taking neighbours by decreasing LCP, as Kruskal's algorithm
takes edges, unites the suffixes into classes that share at least that many words. Each class
keeps its positions in order. Where a union makes two positions neighbours that lie no further
apart than the LCP, the words between them repeat: their distance is a period, and the stretch
that starts there is a run if the word before doesn't continue it. Every run begins with exactly one such pair.
Suffixes that share less than half of `min_length` with any other cannot seed a run and are left
out first, which spares ordinary prose nearly all of the work.

Null texts count as empty and have no runs, and neither have texts shorter than a run. Repeated
rows are treated one by one, rows without an id too. Memory grows with the longest text only.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.text import texts
from quotelake.workers import ship_package_by_value

ship_package_by_value()

MIN_LENGTH = 12

#: Texts are sorted together until they have so many words; a longer text is sorted alone.
WORDS_AT_ONCE = 200_000

RUNS = "array<struct<start: long, length: long, period: long>>"


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of the rows of `keys`, compared by the first key first."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for k in keys:
        new[1:] |= k[order[1:]] != k[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def repeated_windows(words: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """Positions whose next `width` words stand elsewhere in the same text too; a few others may be among them."""
    n = len(words) - width + 1
    if n < 2:
        return np.empty(0, np.int64)
    mixed = owner[:n].astype(np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n].astype(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(mixed)
    same = mixed[order[1:]] == mixed[order[:-1]]
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return np.flatnonzero(repeated)


def suffix_neighbours(words: np.ndarray, owner: np.ndarray, width: int):
    """(a, b, lcp) of neighbours among the sorted suffixes that share `width` words or more with another.

    Suffixes are ranked by their first `width` words, then by twice as many, until all differ.
    A text must end in a word of its own.
    """
    starts = repeated_windows(words, owner, width)
    if not len(starts):
        return (np.empty(0, np.int64),) * 3
    at = np.union1d(starts, starts + width)  # windows are ranked where a repeated one begins or ends
    place = np.zeros(len(words) + width, np.int64)  # of each position in `at`, from 1
    place[at] = np.arange(1, len(at) + 1)
    padded = np.concatenate((words, np.full(width, -1, words.dtype)))
    ranks, length, levels = _ranks(owner[at], *(padded[at + i] for i in range(width))), width, []
    while True:
        ranks = np.concatenate(([-1], ranks))
        levels.append((length, ranks))
        if ranks.max() + 1 == len(at):
            break
        ahead = place[np.minimum(at + length, len(words))]
        ranks, length = _ranks(ranks[1:], ranks[ahead]), 2 * length
    order = at[np.argsort(ranks[1:])]
    a, b = order[:-1], order[1:]
    lcp = np.zeros(len(a), np.int64)
    for length, ranks in reversed(levels):
        lcp += length * (ranks[place[a + lcp]] == ranks[place[b + lcp]])
    for _ in range(width - 1):
        lcp += padded[a + lcp] == padded[b + lcp]
    keep = (lcp >= width) & (owner[a] == owner[b])
    return a[keep], b[keep], lcp[keep]


def run_seeds(a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Rows (position, next position, lcp) that become neighbours in a class at a distance within their LCP."""
    order = np.argsort(-lcp, kind="stable")
    parent: dict[int, int] = {}
    positions: dict[int, list[int]] = {}
    seeds = []

    def root(x: int) -> int:
        if x not in parent:
            parent[x], positions[x] = x, [x]
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x, y, shared in zip(a[order].tolist(), b[order].tolist(), lcp[order].tolist()):
        large, small = root(x), root(y)
        if len(positions[large]) < len(positions[small]):
            large, small = small, large
        parent[small] = large
        into, moved = positions[large], positions.pop(small)
        for i, p in enumerate(moved):
            k = bisect_left(into, p)
            if k and p - into[k - 1] <= shared and (not i or into[k - 1] != moved[i - 1]):
                seeds.append((into[k - 1], p, shared))
            if k < len(into) and into[k] - p <= shared and (i + 1 == len(moved) or into[k] < moved[i + 1]):
                seeds.append((p, into[k], shared))
            into.insert(k, p)
    return np.array(seeds, np.int64).reshape(-1, 3)


def find_runs(texts_words: list[list[bytes]], min_length: int = MIN_LENGTH) -> list[list[tuple[int, int, int]]]:
    """Per text its runs (start, length, period), by start, then period."""
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(w) + 1 for w in texts_words])
    begins = np.cumsum(sizes) - sizes
    words = np.empty(sizes.sum(), np.int64)
    for begin, own in zip(begins.tolist(), texts_words):
        words[begin:begin + len(own)] = [numbers.setdefault(w, len(numbers)) for w in own]
    words[begins + sizes - 1] = len(numbers) + np.arange(len(sizes))  # ends no other text and no word equals
    owner = np.repeat(np.arange(len(sizes)), sizes)
    first, second, shared = run_seeds(*suffix_neighbours(words, owner, -(-min_length // 2))).T
    period = second - first
    start = first - begins[owner[first]]
    whole = (start == 0) | (words[first - 1] != words[second - 1])
    whole &= period + shared >= min_length
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts_words]
    rows = np.column_stack((owner[first], start, period + shared, period))[whole]
    for text, *run in rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))].tolist():
        found[text].append(tuple(run))
    return found


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words outside of every run's later periods."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        if end > at:
            kept += words[at:max(at, start)]
            at = end
    return kept + words[at:] if at else words


def _finder(min_length: int):
    def run(batches):
        for batch in batches:
            held, size, begin = [], 0, 0
            texts_in = batch.column(1).cast(pa.large_binary())
            for i, text in enumerate(texts_in):
                held.append(text.as_py().split())  # bytes split at ASCII white space only
                size += len(held[-1])
                if size >= WORDS_AT_ONCE or i + 1 == len(texts_in):
                    found = find_runs(held, min_length)
                    runs = pa.array([[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in found],
                                    pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])))
                    left = [b" ".join(without_repeats(w, rs)).decode() for w, rs in zip(held, found)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(begin, len(held)), pa.array([len(w) for w in held], pa.int64()), runs, pa.array(left, pa.string())],
                        names=["doc_id", "n_words", "runs", "text"])
                    held, size, begin = [], 0, i + 1
    return run


def collapse_repetitions(docs: DataFrame, min_length: int = MIN_LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, runs, text) per row: the runs by start, and the words joined by one space without later periods."""
    rows = texts(docs, id_col, text_col)
    return rows.mapInArrow(_finder(min_length), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, runs {RUNS}, text string")


def repetition_report(docs: DataFrame, min_length: int = MIN_LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the number of runs, the longest one (ties: smallest start, then period) and digests of all runs and of the text left."""
    found = collapse_repetitions(docs, min_length, id_col, text_col)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("from_end"), (-r["period"]).alias("repeats"))))
    lines = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))))
    return (found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.from_end")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.repeats")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.repeats")).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"), "n_words"))
