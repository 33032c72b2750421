"""Placing rows in shards by a hierarchical weighted hash tree.

A topology is a tree of regions, racks and shards. A row descends it by one weighted
hash draw per level: each child gets the exponential clock -ln(u) / weight, u being a
hash of the row's key and the child's name, and the earliest clock wins. A child is
chosen in proportion to its weight, and changing one subtree's weight only moves rows
into or out of that subtree: all other children keep their clocks.

Growing by one shard hangs it under the root as a branch of its own. Added to an
existing rack it would also raise that region's weight, and the rows the region won
would spread over its old shards; as its own branch it takes rows only into itself.

Equal keys share a shard; a null key is a key like any other. Extra columns are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from quotelake.llm.text import texts
from quotelake.tables import read_table

#: What a stored row weighs besides its text.
ROW_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def regular_topology(regions: int, racks: int, shards: int) -> list[Shard]:
    """`regions` x `racks` x `shards` equal shards, numbered from 0."""
    return [Shard(f"region{n // (racks * shards)}", f"rack{n // shards % racks}", n) for n in range(regions * racks * shards)]


def grow(topology: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The topology with one more shard, which takes rows only into itself."""
    n = max(s.shard for s in topology) + 1
    return [*topology, Shard(f"single{n}", "rack0", n, weight)]


def _children(topology: list[Shard]) -> Column:
    """Map of each inner node's name to its children, with the weight of all shards below them."""
    tree: dict[str, dict[str, float]] = {}
    for s in topology:
        path = ["", s.region, f"{s.region}/{s.rack}", f"{s.region}/{s.rack}/{s.shard}"]
        for parent, child in zip(path, path[1:]):
            below = tree.setdefault(parent, {})
            below[child] = below.get(child, 0.0) + s.weight
    entries = [x for parent, below in tree.items() for x in (
        F.lit(parent), F.array(*(F.struct(F.lit(n).alias("name"), F.lit(w).alias("weight")) for n, w in below.items())))]
    return F.create_map(*entries)


def _draw(key: Column, children: Column) -> Column:
    """The name of the child whose weighted clock for `key` rings first."""
    def clock(child: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) * F.lit(math.ldexp(1.0, -53))
        return F.struct((-F.log(u) / child["weight"]).alias("at"), child["name"].alias("name"))

    return F.array_min(F.transform(children, clock))["name"]


def with_shard(df: DataFrame, key: str, topology: list[Shard], name: str = "shard") -> DataFrame:
    """Add the int column `name`: the shard of each row's key."""
    children, node = _children(topology), F.lit("")
    for _level in ("region", "rack", "shard"):
        node = _draw(F.col(key), F.element_at(children, node))
    return df.withColumn(name, F.substring_index(node, "/", -1).cast("int"))


def with_slot(df: DataFrame, key: str, shard: str = "shard", blocks: int = 256) -> DataFrame:
    """Add `slot`: a gapless number from 0 within each shard.

    Rows are numbered within `blocks` hashed blocks of a shard, and each block starts
    where the counts of the earlier ones end, so no task has to sort a whole shard.
    """
    blocked = df.withColumn("slot_block", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(blocks)).cast("int"))
    before = W.partitionBy(shard).orderBy("slot_block").rowsBetween(W.unboundedPreceding, -1)
    starts = (blocked.groupBy(shard, "slot_block").agg(F.count(F.lit(1)).alias("n"))
              .select(shard, "slot_block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("slot_start")))
    place = F.row_number().over(W.partitionBy(shard, "slot_block").orderBy(key)) - 1
    return (blocked.withColumn("slot_place", place).join(starts, [shard, "slot_block"])
            .withColumn("slot", (F.col("slot_start") + F.col("slot_place")).cast("long"))
            .drop("slot_block", "slot_start", "slot_place"))


def shard_documents(docs: DataFrame, topology: list[Shard], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's size, checksum, shard, place in the shard, and shard after growing by one."""
    rows = texts(docs, id_col, text_col).select(
        "doc_id", (F.octet_length("text") + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
    placed = with_slot(with_shard(rows, "doc_id", topology), "doc_id")
    return (with_shard(placed, "doc_id", grow(topology), "grown_shard")
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents spread over 40 shards: 4 regions of 2 racks of 5 shards."""
    return shard_documents(read_table(spark, tables_dir, "documents"), regular_topology(4, 2, 5))
