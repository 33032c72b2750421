"""Shared pieces of the corpus operators: reading text columns and their two notions of normal text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole_row: bool = False) -> DataFrame:
    """(doc_id, text[, row]): null texts become empty; `row` packs every input column, so no name can clash."""
    cols = [F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")]
    return docs.select(*cols, *([F.struct("*").alias("row")] if whole_row else []))


def with_row_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(key, text, row) of integer ids: a row without one gets a key above all usual ids from its text's hash; `row` packs all columns."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(1 << 62)
    return docs.select(F.coalesce(F.col(id_col).cast("long"), own).alias("key"), text.alias("text"), F.struct("*").alias("row"))


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id written as text, modulo `modulus`: a stable split into folds."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(modulus))


#: Keeps lower-case letters, digits and all bytes of non-ASCII characters; every other byte becomes a space.
_WORD_BYTES = bytes(b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in range(256))


def plain_words(text: str) -> list[bytes]:
    """The text's words in lower case without ASCII punctuation, as UTF-8."""
    return text.lower().encode().translate(_WORD_BYTES).split()
