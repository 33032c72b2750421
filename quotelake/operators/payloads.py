"""Provider payloads: long attribute rows, wide snapshot rows and typed snapshots.

Parsing happens in Arrow batches on the executors (`mapInPandas` for the long
form, an Arrow UDF for the wide form), one JSON text at a time; everything
after parsing is plain Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake import schemas
from quotelake.functions.coerce import nan_to_null, text_to_bigint, text_to_double
from quotelake.functions.payload import last_values, object_entries
from quotelake.workers import ship_package_by_value

ship_package_by_value()

#: Entries take many times the memory of their payload's text.
PAYLOADS_AT_ONCE = 250

ENTRY_FIELDS = [
    T.StructField("pos", T.IntegerType()),
    T.StructField("attribute", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("kind", T.StringType()),
]


def payload_entries(df: DataFrame, payload_col: str = "payload", keep: list[str] | None = None,
                    only: list[str] | None = None) -> DataFrame:
    """One row per top-level key occurrence of each payload that is a JSON object.

    Output: the `keep` columns, then `pos` (0-based position of the occurrence),
    `attribute`, `value` (see `object_entries`) and `kind` (null, text, number or
    other). `only` restricts the rows to the named attributes, which keeps the
    output small when a job needs a handful of the ~100 attributes. A task holds
    the entries of `PAYLOADS_AT_ONCE` payloads at a time.
    """
    keep = [c for c in df.columns if c != payload_col] if keep is None else keep
    wanted = None if only is None else set(only)
    in_df = df.select(*keep, payload_col)
    out_schema = T.StructType([in_df.schema[c] for c in keep] + ENTRY_FIELDS)

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in (batch.iloc[at:at + PAYLOADS_AT_ONCE] for batch in batches for at in range(0, len(batch), PAYLOADS_AT_ONCE)):
            idx, pos, attr, val, kind = [], [], [], [], []
            for i, text in enumerate(pdf[payload_col].tolist()):
                entries = object_entries(text)
                if not entries:
                    continue
                for p, (k, v, kd) in enumerate(entries):
                    if wanted is None or k in wanted:
                        idx.append(i)
                        pos.append(p)
                        attr.append(k)
                        val.append(v)
                        kind.append(kd)
            out = pdf[keep].iloc[idx].reset_index(drop=True)
            out["pos"] = pd.array(pos, dtype="Int32")
            out["attribute"] = pd.array(attr, dtype=object)
            out["value"] = pd.array(val, dtype=object)
            out["kind"] = pd.array(kind, dtype=object)
            yield out

    return in_df.mapInPandas(explode, out_schema)


def _field_texts(texts: pa.Array, names: list[str]) -> pa.StructArray:
    """`n_keys` and the named attributes of each payload; only one payload at a time becomes Python text."""
    rows = []
    for text in texts:
        entries = object_entries(text.as_py())
        rows.append((None if entries is None else len(entries), *last_values(entries, names)))
    columns = list(zip(*rows)) or [()] * (1 + len(names))
    return pa.StructArray.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.string()) for c in columns[1:])], names=["n_keys", *names])


def payload_fields(payload: Column, names: list[str]) -> Column:
    """A struct of the named attributes' value texts plus `n_keys`, from one payload.

    `n_keys` counts key occurrences and is NULL when the payload is not a JSON
    object. A repeated key's last occurrence wins, even when it is null.
    """
    fields = [T.StructField("n_keys", T.IntegerType())] + [T.StructField(n, T.StringType()) for n in names]
    schema = T.StructType(fields)

    @F.arrow_udf(schema)
    def extract(texts: pa.Array) -> pa.Array:
        return _field_texts(texts, names)

    # A plan may repeat a deterministic function to filter on its result; this one is dear.
    return extract.asNondeterministic()(payload)


def typed_snapshot_columns(fields_struct: str) -> list[Column]:
    """The nine snapshot attributes typed as the raw snapshot stores them.

    Text columns keep the value text. Whole-number columns accept integral
    numbers only; double columns accept numbers and Infinity; NaN and other text
    become NULL.
    """
    cols = []
    for n in schemas.SNAPSHOT_ATTRIBUTES:
        text = F.col(f"{fields_struct}.{n}")
        if n in schemas.BIGINT_ATTRIBUTES:
            cols.append(text_to_bigint(text).alias(n))
        elif n in schemas.DOUBLE_ATTRIBUTES:
            cols.append(nan_to_null(text_to_double(text)).alias(n))
        else:
            cols.append(text.alias(n))
    return cols
