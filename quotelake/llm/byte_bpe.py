"""Byte-level BPE encoding and decoding, with the merging done by recursive SQL.

Each task splits its texts into pieces by the vocabulary's pattern and hands the distinct
pieces to an in-process DuckDB as rows of token positions. A recursive query joins
neighbouring tokens with the merge table and contracts, in every piece, the leftmost pair
of minimum rank, until no pair can be merged; ordered aggregation then gives each piece's
ids and its bytes again. Texts are put together from their pieces.

A piece takes one step for each merge, over all its rows. That suits words; pieces of more
than `LONG_PIECE` bytes, such as a long run of letters without any space, are merged by
the tokenizer library instead.

Null texts count as empty: no tokens, no bytes. One row is returned per input row.
"""

from __future__ import annotations

import base64
import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quotelake.llm.text import texts
from quotelake.tables import read_table
from quotelake.workers import ship_package_by_value

ship_package_by_value()

#: Splits a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of distinct pieces merged by one query, and distinct words a task remembers: bounds on its memory.
BLOCK_BYTES = 300_000
REMEMBERED_WORDS = 500_000

LONG_PIECE = 200

#: `best` is each piece's first merge: the rank, and below it in 20 bits the position. Positions stay gapless.
#: The tokens are sorted once for both aggregates, which a connection of one thread reads in that order.
ENCODE_SQL = """
WITH RECURSIVE walk(step, piece, pos, token) AS (
    SELECT 0, piece, pos, token FROM start
    UNION ALL
    SELECT step + 1, piece, pos - (pos > best & 1048575)::INT,
           CASE WHEN pos = best & 1048575 THEN (best >> 20)::INT ELSE token END
    FROM walk JOIN (
        SELECT l.piece, min(m.merged::BIGINT << 20 | l.pos) AS best
        FROM walk l JOIN walk r ON r.piece = l.piece AND r.pos = l.pos + 1
        JOIN merges m ON m.first = l.token AND m.second = r.token
        GROUP BY l.piece) USING (piece)
    WHERE pos <> (best & 1048575) + 1
)
SELECT piece, string_agg(token::VARCHAR, ' ') AS ids, string_agg(hex, '') AS hex
FROM (FROM walk JOIN (SELECT piece, max(step) AS step FROM walk GROUP BY piece) USING (piece, step)
      JOIN vocabulary USING (token) ORDER BY piece, pos)
GROUP BY piece ORDER BY piece
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> rank, from a file of base64 token and rank per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens that joins to a token, as (first, second, merged)."""
    pairs = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
             if t[:i] in ranks and t[i:] in ranks]
    return pa.table({name: pa.array(column, pa.int32()) for name, column in zip(("first", "second", "merged"), zip(*pairs))})


class WordEncoder:
    """One task's encoder: remembers each distinct word's (ids, bytes), merging new ones with DuckDB.

    A word is what stands between two single spaces, with the space before it. The
    pattern never matches across the start of such a word, so words encode separately.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        import duckdb
        import regex
        import tiktoken

        self.ranks, self.words = ranks, {}
        self.split = regex.compile(pattern).findall
        self.space_run = regex.compile(r"\s |^ ").search
        self.library = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        tables = {"merges": merge_table(ranks),
                  "vocabulary": pa.table({"token": pa.array(ranks.values(), pa.int32()), "hex": [t.hex() for t in ranks]})}
        for name, table in tables.items():
            self.db.register("arrow_table", table)
            self.db.execute(f"CREATE TABLE {name} AS FROM arrow_table")
            self.db.unregister("arrow_table")

    def encode(self, texts: list[str]) -> list[tuple[str, bytes]]:
        """(space-joined ids, decoded bytes) of each text."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        in_words = [self._words(t) for t in texts]
        self._learn(set().union(*in_words) - self.words.keys())
        out = []
        for words in in_words:
            ids, raw = zip(*map(self.words.__getitem__, words)) if words else ((), ())
            out.append((" ".join(ids), b"".join(raw)))
        return out

    def _words(self, text: str) -> list[str]:
        if not text:
            return []
        if self.space_run(text):  # spaces that follow white space may belong to its piece
            return self.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + w for w in rest]]

    def _learn(self, words: set[str]) -> None:
        in_pieces = {w: self.split(w) for w in words}
        found, block, size = {}, [], 0
        for piece in set().union(*in_pieces.values()):
            raw = piece.encode()
            if raw in self.ranks:
                found[piece] = (str(self.ranks[raw]), raw)
            elif len(raw) > LONG_PIECE:
                ids = self.library.encode_ordinary(piece)
                found[piece] = (" ".join(map(str, ids)), self.library.decode_bytes(ids))
            else:
                block.append((piece, raw))
                size += len(raw)
            if size >= BLOCK_BYTES:
                found.update(self._merge(block))
                block, size = [], 0
        if block:
            found.update(self._merge(block))
        for word, pieces in in_pieces.items():
            self.words[word] = (" ".join([found[p][0] for p in pieces]), b"".join([found[p][1] for p in pieces]))

    def _merge(self, block: list[tuple[str, bytes]]):
        lengths = np.array([len(raw) for _, raw in block])
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(raw for _, raw in block), np.uint8)
        self.db.register("start", pa.table({
            "piece": np.repeat(np.arange(len(block), dtype=np.int32), lengths),
            "pos": (np.arange(len(data)) - np.repeat(starts, lengths)).astype(np.int32),
            "token": self.byte_ids[data]}))
        merged = self.db.sql(ENCODE_SQL).to_arrow_table()
        self.db.unregister("start")
        for (piece, _), ids, raw in zip(block, merged["ids"].to_pylist(), merged["hex"].to_pylist()):
            yield piece, (ids, bytes.fromhex(raw))


def _encoder(ranks, pattern: str, digests: bool):
    def encode(batches):
        encoder = WordEncoder(ranks.value, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                encoded = encoder.encode(part.column(1).to_pylist())
                counts = pa.array([ids.count(" ") + 1 if ids else 0 for ids, _ in encoded], pa.int64())
                if digests:
                    columns = {"ids_sha256": pa.array([sha256(ids.encode()).hexdigest() for ids, _ in encoded], pa.string()),
                               "decoded_sha256": pa.array([sha256(raw).hexdigest() for _, raw in encoded], pa.string())}
                else:
                    columns = {"ids": pa.array([[int(i) for i in ids.split()] for ids, _ in encoded], pa.list_(pa.int32())),
                               "decoded": pa.array([raw.decode() for _, raw in encoded], pa.string())}
                yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), "n_tokens": counts, **columns})
    return encode


def encode_texts(docs: DataFrame, ranks_file: str, pattern: str = PATTERN, digests: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) per row; with `digests`, SHA-256 of the space-joined ids and of the decoded bytes instead."""
    rows = texts(docs, id_col, text_col)
    results = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    return rows.mapInArrow(_encoder(ranks, pattern, digests),
                           f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, {results}")


def document_bpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text decoded from them."""
    return encode_texts(read_table(spark, tables_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), digests=True)
