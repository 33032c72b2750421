"""Scoring texts by how likely a language model finds them.

The model is a small causal self-attention network over subword ids (see `attention`). Its
background, the frequency of each subword, is counted over all training texts. Its attention
weights and the distributions that they choose among are learnt from all of them too: each
partition learns from every one of its texts, from a start that all share, and what they
learnt is put together. Every text is scored whole, in overlapping windows that score each
subword once.

Beside it stands a base score from word counts alone: add-one smoothed frequencies of whole
words over all training texts. Their vocabulary grows with the corpus, so it is never
gathered anywhere: blocks of documents list their distinct words, the counts are summed per
word by a shuffle and joined back to the blocks.

Words are runs of anything but ASCII white space, A-Z in lower case; each text closes with an
end, counted as a word. Null and empty texts hold only the end. Words are told apart by
64-bit hashes. Repeated rows are scored, and counted, as often as they occur.
"""

from __future__ import annotations

import os
import pickle
import uuid
from collections import Counter, defaultdict
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.attention import KEY_WIDTH, MIXTURE, AttentionModel, windows
from quotelake.llm.text import id_remainder, texts
from quotelake.tables import arrow_filesystem, new_work_dir, read_table
from quotelake.workers import ship_package_by_value

ship_package_by_value()

#: The network starts from so many windows at most, of so many training texts at most, unless a caller sets others.
SAMPLE_WINDOWS = 16_000
SAMPLE_TEXTS = 1_000

#: Windows in each learning step on all training texts, and the step's size.
LEARNT = 512
RATE = 0.1

#: Documents that share one list of distinct words, at most.
BLOCK_DOCS = 1_000

#: Hashed like a word; no word holds white space.
END_WORD = b"\n"


class Subwords:
    """Splits UTF-8 words into subword ids, each distinct word once as long as it is remembered."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end, self.start = self.processor.vocab_size(), self.processor.bos_id()
        self._forget()

    def _forget(self) -> None:
        self.places = defaultdict(None, {END_WORD: 0})
        self.places.default_factory = self.places.__len__  # a new word takes the next place
        self.ids, self.lengths = np.array([self.end], np.int32), np.ones(1, np.int64)
        self.begins = np.zeros(1, np.int64)

    def flat(self, words) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in a row, each word's number of ids)."""
        if len(self.places) > 500_000:
            self._forget()
        known = len(self.places)
        at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        if len(self.places) > known:
            split = self.processor.encode([w.decode() for w in islice(self.places, known, None)], num_threads=1)
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(split), np.int32)])
            self.lengths = np.concatenate([self.lengths, np.fromiter(map(len, split), np.int64, len(split))])
            self.begins = np.cumsum(self.lengths) - self.lengths
        n = self.lengths[at]
        return self.ids[np.repeat(self.begins[at] - (np.cumsum(n) - n), n) + np.arange(n.sum())], n


def words_of(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END_WORD]


def _windows_of(batches, subwords: Subwords):
    """(inputs, targets) of all texts' windows, for some texts at a time."""
    def together():
        ids, lengths = subwords.flat([*chain.from_iterable(waiting)])
        ends = np.cumsum(lengths)[np.cumsum([*map(len, waiting)]) - 1]
        return windows(np.split(ids, ends[:-1]), subwords.start)[:2]

    waiting, held = [], 0
    for text in (t for batch in batches for t in batch.column("text").cast(pa.binary())):
        waiting.append(words_of(text.as_py()))
        held += len(waiting[-1])
        if held > 100_000:
            yield together()
            waiting, held = [], 0
    if waiting:
        yield together()


def _subword_counter(tokenizer):
    """Counts whole words first, so that each distinct one is split once."""
    def run(batches):
        subwords, words = Subwords(tokenizer.value), Counter()
        counts = np.zeros(subwords.end + 1)

        def settle():
            ids, lengths = subwords.flat(words)
            counts[:] += np.bincount(ids, np.repeat(list(words.values()), lengths), len(counts))
            words.clear()

        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                words.update(words_of(text.as_py()))
                if len(words) > 300_000:
                    settle()
        if words:
            settle()
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"subword": used, "n": counts[used].astype(np.int64)})
    return run


def _stored(model: AttentionModel, folder: str) -> str:
    """Write the network, with its class for workers without this package, to a new file of the shared folder."""
    filesystem, inner = arrow_filesystem(folder)
    filesystem.create_dir(inner, recursive=True)
    name = uuid.uuid4().hex
    with filesystem.open_output_stream(f"{inner}/{name}") as f:
        f.write(cloudpickle.dumps(model))
    return f"{folder}/{name}"


def _loaded(path: str) -> AttentionModel:
    filesystem, inner = arrow_filesystem(path)
    with filesystem.open_input_file(inner) as f:
        return pickle.loads(f.read())


def _starter(tokenizer, frequency: np.ndarray, most_windows: int, folder: str):
    """A first network, which gives the distributions their roles."""
    def run(batches):
        taken, total, model = [], 0, AttentionModel(frequency)
        for found in _windows_of(batches, Subwords(tokenizer.value)) if most_windows else []:
            taken.append(found)
            total += len(found[0])
            if total >= most_windows:
                break
        if taken:
            model.fit(*(np.concatenate(x)[:most_windows] for x in zip(*taken)))
        yield pa.RecordBatch.from_pydict({"model": [_stored(model, folder)]})
    return run


def _learner(tokenizer, model: str, names: list[str], rate: float):
    """What the network learns from all texts of a partition, per subword and, in one more row, for the distances.

    This is how often the subword was read, its attention weights times that number, and how often
    each distribution is expected to have given it.
    """
    def run(batches):
        subwords, network, squares = Subwords(tokenizer.value), _loaded(model), {}
        counts = np.zeros((subwords.end + 2, MIXTURE))
        read = np.zeros(subwords.end + 2)
        for inputs, targets in _windows_of(batches, subwords):
            read += np.bincount(inputs.ravel(), minlength=len(read))
            read[-1] += len(inputs)
            for at in range(0, len(inputs), LEARNT) if rate else []:
                network.learn(inputs[at:at + LEARNT], targets[at:at + LEARNT], counts, squares, rate)
            if not rate:
                network.add_expected_counts(inputs, targets, counts)
        used, weights = np.flatnonzero(read), network.weights
        for at in np.array_split(used, len(used) // 4096 + 1):
            sums = np.hstack([read[at, None], weights[at] * read[at, None], counts[at]])
            yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(c) for c in np.ascontiguousarray(sums.T))], names=["subword", *names])
    return run


def _merger(model: str, names: list[str], folder: str):
    """The network with the partitions' mean weights, by how often each read a subword, and distributions from all their counts."""
    def run(batches):
        network = _loaded(model)
        weights, expected = network.weights, np.zeros((len(network.frequency) + 1, MIXTURE))
        for batch in batches:
            at, sums = batch.column("subword").to_numpy(), np.column_stack([batch.column(n).to_numpy() for n in names])
            weights[at], expected[at] = sums[:, 1:-MIXTURE] / sums[:, :1], sums[:, -MIXTURE:]
        network.weights = weights
        network.refit(expected[:-1])
        yield pa.RecordBatch.from_pydict({"model": [_stored(network, folder)]})
    return run


def fit_model(training: DataFrame, tokenizer, sample_texts: int = SAMPLE_TEXTS, sample_windows: int = SAMPLE_WINDOWS):
    """Fit the model on (doc_id, text) rows; `tokenizer` is a broadcast subword model. Returns the path of its file.

    A sample of the given size only gives the network a start. From there every partition goes on learning from
    each of its texts, and the partitions' weights and counts are put together; without sample windows the attention
    stays as it began, and only the distributions are fitted.
    Tasks fit the network and pass it on in files, so that it never comes to the driver.
    """
    folder = new_work_dir(training.sparkSession, "network")
    counted = (training.mapInArrow(_subword_counter(tokenizer), "subword long, n long")
               .groupBy("subword").agg(F.sum("n").alias("n")).toArrow())
    frequency = np.full(Subwords(tokenizer.value).end + 1, 0.1)
    frequency[counted["subword"].to_numpy()] += counted["n"].to_numpy()
    frequency = (frequency / frequency.sum()).astype(np.float32)
    sample = training.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts).select("text").repartition(1)
    started = sample.mapInArrow(_starter(tokenizer, frequency, sample_windows, folder), "model string").first()
    first = started["model"] if started else _stored(AttentionModel(frequency), folder)
    # Few partitions, since what each one learns may be as large as the vocabulary.
    parts = training.coalesce(2 * training.sparkSession.sparkContext.defaultParallelism).select("text")
    names = [f"n{i}" for i in range(1 + 2 * KEY_WIDTH + 3 * MIXTURE)]
    learner = _learner(tokenizer, first, names, RATE if sample_windows else 0)
    summed = (parts.mapInArrow(learner, ", ".join(["subword long", *(f"{n} double" for n in names)]))
              .groupBy("subword").agg(*(F.sum(n).alias(n) for n in names)))
    merged = summed.repartition(1).mapInArrow(_merger(first, names, folder), "model string").first()
    return merged["model"] if merged else first


def _packed(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.astype(np.int32).tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, length: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 4 * length, codec="zstd", asbytes=True), np.int32)


def _scorer(tokenizer, model, schema):
    """Per document its model score and word places; per block of documents its distinct words, on the first one's row."""
    def run(batches):
        from xxhash import xxh64_intdigest

        subwords, network = Subwords(tokenizer.value), _loaded(model)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(at, BLOCK_DOCS)
                places: dict[bytes, int] = {}
                rows, trained = {name: [] for name in schema.names}, []
                found = [np.array([places.setdefault(w, len(places)) for w in words_of(text.as_py())], np.int32)
                         for text in part.column("text").cast(pa.binary())]
                ids, lengths = subwords.flat(places)
                begins = np.cumsum(lengths) - lengths
                for at_places, held_out in zip(found, part.column("held_out").to_pylist()):
                    own, times = np.unique(at_places, return_counts=True)
                    n = lengths[at_places]
                    spread = np.repeat(begins[at_places] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                    inputs, targets, _ = windows([ids[spread]], subwords.start)
                    rows["score"].append(float(network.log10(inputs, targets).sum()))
                    rows["n_tokens"].append(len(at_places))
                    rows["n_places"].append(len(own))
                    rows["places"].append(_packed(np.diff(own, prepend=0)))
                    rows["times"].append(_packed(times))
                    if not held_out:
                        trained.append((own, times))
                counts = np.zeros(len(places), np.int64)
                for own, times in trained:
                    counts[own] += times
                hashes = np.array([xxh64_intdigest(w) for w in places], np.uint64).view(np.int64)
                rest = [None] * (part.num_rows - 1)
                rows |= {"doc_id": part.column("doc_id"), "held_out": part.column("held_out"), "words": [hashes, *rest],
                         "counts": [counts, *rest], "n_words": [len(places)] * part.num_rows,
                         "block": [int.from_bytes(os.urandom(8), "little", signed=True)] * part.num_rows}
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, schema.field(n).type)
                                                  for n, c in ((n, rows[n]) for n in schema.names)], names=schema.names)
    return run


def _base_scorer(denominator: float, names: list[str]):
    def run(docs, words):
        place = words["place"].to_numpy()
        counts = np.zeros(docs["n_words"][0].as_py() if docs.num_rows else 0, np.int64)
        counts[place] = words["count"].to_numpy()
        logs = np.log10(counts + 1.0)
        known, base = [], []
        for length, places, times in zip(*(docs[c].to_pylist() for c in ("n_places", "places", "times"))):
            at, n = np.cumsum(_unpacked(places, length)), _unpacked(times, length)
            known.append(int(n[counts[at] > 0].sum()))
            base.append(float(n @ logs[at] - n.sum() * np.log10(denominator)))
        return pa.table([*(docs[c] for c in ("doc_id", "held_out", "n_tokens")), pa.array(known, pa.int64()),
                         pa.array(base, pa.float64()), docs["score"]], names=names)
    return run


def score_texts(docs: DataFrame, held_out, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", **sample: int) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) per row.

    `sample` may set how much the network starts from: see `fit_model`.

    `held_out` is a condition on `doc_id`; rows it holds for are scored but not learnt from.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    spark = docs.sparkSession
    rows = texts(docs, id_col, text_col).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    with open(tokenizer_file, "rb") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    model = fit_model(rows.where("not held_out"), tokenizer, **sample)
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"doc_id {kind}, held_out boolean, n_tokens long, score double, n_places int, places binary, times binary, "
                                "n_words int, block long, words array<long>, counts array<long>")
    # Written before it is used, since block names are drawn at random and must not change.
    path = new_work_dir(spark, "scores")
    rows.mapInArrow(_scorer(tokenizer, model, to_arrow_schema(schema)), schema).write.parquet(path)
    scored, lists = (spark.read.schema(schema).parquet(path) for _ in range(2))  # apart, so that their columns are too
    words = lists.where("words is not null").select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w")).select(
        "block", "place", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    totals = words.where("n > 0").groupBy("word").agg(F.sum("n").alias("count"))
    seen = totals.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    back = words.select("block", "place", "word").join(totals, "word").select("block", "place", "count")
    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]
    based = (scored.select("block", "doc_id", "held_out", "n_tokens", "score", "n_places", "places", "times", "n_words").groupBy("block")
             .cogroup(back.groupBy("block"))
             .applyInArrow(_base_scorer(seen["n"] + seen["v"] + 1.0, names),
                           f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double"))
    return based.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(seen["n"]).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score under a model that never saw a seventh of them."""
    return score_texts(read_table(spark, tables_dir, "documents"), id_remainder(F.col("doc_id"), 7) == 2,
                       os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
