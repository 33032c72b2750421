"""Exact top-k search by inner product, over vectors of whole numbers.

Comparing every query with every vector component by component is avoided where a cheaper
bound already rules a vector out. Each vector is cut into segments, and of each segment only
mean and deviation are looked at first. For two segments of length L these bound the distance
from below: |a - b|^2 >= L * ((mean a - mean b)^2 + (dev a - dev b)^2). With both lengths known,
that bounds the inner product from above. Bounds are taken with long segments first, then with
shorter ones; what could still enter a query's best k is then multiplied out exactly.

Queries and vectors meet in a grid of cells: each query goes to every slice of the vectors, each
vector to every group of queries, and a cell keeps the best k for each of its queries. Cells have
a bounded size, so no task grows with the input.

Rows whose id or vector is null, or whose vector holds a null, NaN or infinite component, take no
part. A shorter vector counts as ending in zeros, an empty one as all zeros. Rows that share a
query's id are not among its results; otherwise repeated rows count one by one. Ties go to the
smaller id. Scores must fit 64 bits. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.tables import read_table
from quotelake.workers import ship_package_by_value

ship_package_by_value()

#: Segment lengths, coarse to fine; each divides the one before.
SEGMENTS = (16, 4, 2)

#: Queries and vectors that meet in one cell, about.
CELL_QUERIES = 32_768
CELL_VECTORS = 131_072

#: Vectors that a cell bounds at once, and components of pairs that it multiplies out at once.
STEP = 512
PAIR_COMPONENTS = 4_000_000


def statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Per vector the means and deviations of its segments, scaled so that their inner product is the bound."""
    segments = vectors.reshape(len(vectors), -1, length)
    return np.concatenate((segments.mean(2), segments.std(2)), axis=1) * np.sqrt(length)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)


class BestMatches:
    """The best k vectors seen so far for each query; vectors must come in ascending order of their ids."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.levels = [statistics(queries, n) for n in SEGMENTS]
        self.longest = np.sqrt((queries.astype(float) ** 2).sum(1)).max(initial=0)
        self.found = tuple(np.empty(0, np.int64) for _ in range(3))  # place of the query, score, id
        self.least = np.full(len(ids), -np.inf)  # what a further vector must exceed

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        slack = 1e-6 + 1e-9 * self.longest * np.sqrt((vectors.astype(float) ** 2).sum(1)).max()  # for rounding
        left = np.arange(len(ids))
        for length, of_queries in zip(SEGMENTS, self.levels):
            open_pairs = of_queries @ statistics(vectors[left], length).T + slack > self.least[:, None]
            stay = open_pairs.any(0)
            left, open_pairs = left[stay], open_pairs[:, stay]
        query, at = np.nonzero(open_pairs)
        at = left[at]
        other = self.ids[query] != ids[at]
        query, at = query[other], at[other]
        better = [np.empty((3, 0), np.int64)]
        step = max(1, PAIR_COMPONENTS // max(1, vectors.shape[1]))
        for i in range(0, len(query), step):
            q, v = query[i:i + step], at[i:i + step]
            score = inner_products(self.queries[q], vectors[v])
            wins = score > self.least[q]
            better.append(np.array((q[wins], score[wins], ids[v[wins]])))
        self._keep(np.concatenate(better, axis=1))

    def _keep(self, new: np.ndarray) -> None:
        if not new.shape[1]:
            return
        query, score, ids = (np.concatenate(both) for both in zip(self.found, new))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.found = tuple(x[rank < self.k] for x in (query, score, ids))
        self.least[query[rank == self.k - 1]] = score[rank == self.k - 1]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of `width` components, shorter ones filled with zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _cell_searcher(k: int, width: int):
    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        asks = table["asks"].to_numpy()
        ids, vectors = table["id"].to_numpy(), _matrix(table["vector"], width)
        best = BestMatches(ids[asks], vectors[asks], k)
        ids, vectors = ids[~asks], vectors[~asks]
        for i in range(0, len(ids) if asks.any() else 0, STEP):
            best.add(ids[i:i + STEP], vectors[i:i + STEP])
        query, score, found = best.found
        return pa.table({"query_id": best.ids[query], "vec_id": found, "score": score})
    return search


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that `is_query` holds for, the k best of all other rows.

    Components x count as floor(scale * x). `rank` counts from 1; a query with fewer other rows gets them all.
    """
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    rows = vectors.where(F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * F.lit(scale))).alias("vector"))
    total, asking, longest = rows.agg(F.count("id"), F.count_if("asks"), F.max(F.size("vector"))).first()
    width = max(1, -(-(longest or 0) // SEGMENTS[0])) * SEGMENTS[0]
    groups = max(1, -(-asking // CELL_QUERIES))
    slices = max(1, -(-total // CELL_VECTORS), min(vectors.sparkSession.sparkContext.defaultParallelism, total // 4096))
    group, part = F.pmod(F.xxhash64("id"), F.lit(groups)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(slices))

    def cells(first: Column, count: int, stride: int) -> Column:
        return F.explode(F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: first + i * stride))

    asks = rows.where("asks").select(cells(group * slices, slices, 1).alias("cell"), "id", "asks", "vector")
    held = rows.select(cells(part, groups, slices).alias("cell"), "id", F.lit(False).alias("asks"), "vector")
    found = asks.unionByName(held).groupBy("cell").applyInArrow(_cell_searcher(k, width), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    return top_matches(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
