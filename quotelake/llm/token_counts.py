"""Counting a text's tokens without tokenising most of it.

White space never joins two tokens in a word-end vocabulary, so a text's count is the
sum over its words. Vocabulary strings that the tokenizer itself encodes as exactly one
token are found once, up front; pre-tokens among them count one, and only the rest goes
through the tokenizer's merges, once per distinct string and task.

Words with characters beyond Latin letters, or that hold a special token's string, are
given to the tokenizer whole, since its normalisation may change how they split. Null
texts count as empty and have no tokens. One row is returned per input row.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from quotelake.llm.text import texts
from quotelake.tables import read_table
from quotelake.workers import ship_package_by_value

ship_package_by_value()

#: How the tokenizer splits lower-case text into pre-tokens.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"

#: ASCII and Latin letters: already composed, and split alike by every Unicode version.
PLAIN = r"[\x21-\x7E¡-ɏ]+"

#: The vocabulary writes each UTF-8 byte as one visible character: itself where Latin-1 shows it, else the next from U+0100 on.
HIDDEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
VISIBLE = {b: 0x100 + i for i, b in enumerate(HIDDEN_BYTES)}

#: What the vocabulary appends to the last token of a word.
WORD_END = "</w>"

#: Distinct words a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


def whole_tokens(tokenizer) -> set[str]:
    """Vocabulary strings that, encoded alone, give exactly one token."""
    hidden = {chr(v): chr(b) for b, v in VISIBLE.items()}
    words = set()
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        raw = "".join(hidden.get(c, c) for c in entry.removesuffix(WORD_END))
        words.add(raw.encode("latin-1").decode("utf-8", "ignore"))
    candidates = [w for w in sorted(words) if regex.fullmatch(PRE_TOKEN, w) and re.fullmatch(PLAIN, w)]
    encoded = tokenizer.encode_batch(candidates, add_special_tokens=False)
    return {w for w, e in zip(candidates, encoded) if len(e.ids) == 1}


class WordCounts(dict):
    """UTF-8 word -> number of tokens, filled in as words are met."""

    def __init__(self, tokenizer, whole: set[str]):
        self.tokenizer, self.merges, self.pieces = tokenizer, tokenizer.model, dict.fromkeys(whole, 1)
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.plain, self.split = re.compile(PLAIN).fullmatch, regex.compile(PRE_TOKEN).findall

    def _merged(self, piece: str) -> int:
        """Tokens of one pre-token, by the vocabulary's merges alone."""
        return len(self.merges.tokenize(piece.encode().decode("latin-1").translate(VISIBLE)))

    def __missing__(self, key: bytes) -> int:
        word = key.decode()
        if not self.plain(word) or any(s in word for s in self.special):
            n = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        else:
            n = 0
            for piece in self.split(word.lower()):
                if piece not in self.pieces:
                    self.pieces[piece] = self._merged(piece)
                n += self.pieces[piece]
        self[key] = n
        return n


def _counter(definition: str, whole: set[str], limit: int):
    def count(batches):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known = WordCounts(tokenizer, whole)
        for batch in batches:
            n_bytes, n_tokens = [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                n_bytes.append(len(text))
                n_tokens.append(sum(map(known.__getitem__, text.split())))  # bytes split at ASCII white space only
                if len(known) > REMEMBERED_WORDS:
                    known = WordCounts(tokenizer, whole)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()), pa.array([n > limit for n in n_tokens])],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])
    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) per row; `over_limit` is n_tokens > limit."""
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    rows = texts(docs, id_col, text_col)
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean"
    return rows.mapInArrow(_counter(definition, whole_tokens(Tokenizer.from_str(definition)), limit), schema)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document under the word vocabulary, against a context of 2,048."""
    return count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2048)
