"""Stacking named frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_union(frames: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """UNION ALL of the frames by column name, each row tagged with its frame's key.

    A column some frame lacks is NULL for that frame's rows.
    """
    tagged = [df.withColumn(tag, F.lit(key)) for key, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
