"""Top-k search, periodic runs and importance resampling against brute force, on small rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from quotelake.llm import exact_search, repetitions, resampling
from tests.llm.test_operators import ODD_TEXTS, by_id, docs, prose

RANDOM = random.Random(11)


def test_top_matches_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "CELL_QUERIES", 10)
    monkeypatch.setattr(exact_search, "CELL_VECTORS", 150)
    monkeypatch.setattr(exact_search, "STEP", 40)
    vectors = [[RANDOM.gauss(0, 1) for _ in range(20)] for _ in range(300)]
    vectors += [vectors[7]] * 60 + [vectors[3][:9], [], None, [1.0, None], [math.nan] * 20, [math.inf], [0.0] * 20]
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors)] + [(None, vectors[0], "x", 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string, score int")
    import numpy as np

    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, *_ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    wanted = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        wanted += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    got = exact_search.top_matches(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(wanted)
    few = exact_search.top_matches(frame.where("vec_id < 3"), F.col("vec_id") == 0)
    assert sorted((r["rank"], r.vec_id) for r in few.collect())[0][0] == 1 and few.count() == 2
    assert exact_search.top_matches(frame.limit(0), F.col("vec_id") == 0).count() == 0


def _runs(words, least):
    """All runs by comparing every pair of words, smaller periods first."""
    found = []
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            length = i + p - start
            if length >= max(least, 2 * p) and not any(words[start:start + length - q] == words[start + q:start + length] for q in range(1, p)):
                found.append((start, length, p))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def _stutter():
    """A text over few words with a periodic part."""
    words = RANDOM.choices("ab" if RANDOM.random() < 0.5 else "abcdef", k=RANDOM.randint(0, 80))
    at, period = RANDOM.randint(0, len(words)), RANDOM.randint(1, 9)
    return " ".join(words[:at] + (words[at:at + period] * 20)[:RANDOM.randint(0, 60)])


def test_runs_equal_a_comparison_of_all_pairs(spark):
    texts = [*ODD_TEXTS, *(_stutter() for _ in range(300)), " ".join(["again and"] * 5000), "é é\t" * 6]
    got = by_id(repetitions.collapse_repetitions(docs(spark, texts)))
    report = by_id(repetitions.repetition_report(docs(spark, texts)))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _runs(words, 12) if len(words) < 1000 else [(0, 10_000, 2)] if "again" in text else []
        assert [(r.start, r.length, r.period) for r in got[i].runs] == runs
        later = {x for start, length, period in runs for x in range(start + period, start + length)}
        left = " ".join(w for x, w in enumerate(words) if x not in later)
        assert (got[i].text, got[i].n_words) == (left, len(words))
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        assert tuple(report[i])[1:8] == (len(runs), start, length, period, 1000 * length // period if runs else None,
                                         hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest(),
                                         hashlib.sha256(left.encode()).hexdigest())
    assert repetitions.collapse_repetitions(docs(spark, texts).limit(0)).count() == 0


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_equals_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIVOTS", 8)
    texts = [*ODD_TEXTS, "x_Y 1-é", *(prose(RANDOM.randint(5, 60)) for _ in range(700))]
    wanted_texts = [None, "", prose(200), texts[-1]]
    target = spark.createDataFrame([(t,) for t in wanted_texts], "text string")
    found, aims = [_features(t) for t in texts], [b for t in wanted_texts for b in _features(t)[1]]
    corpus = [b for _, f in found for b in f]
    held, aimed = Counter(corpus), Counter(aims)
    gains = {b: math.floor(1000 * math.log((aimed[b] + 1) * (len(corpus) + 10_000) / ((n + 1) * (len(aims) + 10_000)))) for b, n in held.items()}
    rows = {}
    for i, (n, features) in enumerate(found):
        h, weight = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16), sum(gains[b] for b in features)
        rows[i] = (n, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i, r in rows.items() if r[0] >= 20), key=lambda i: (-rows[i][3], i))
    rank = {i: k for k, i in enumerate(able[:len(able) * 5 // 100], 1)}
    got = by_id(resampling.resample(docs(spark, texts), target))
    assert {i: tuple(r)[1:] for i, r in got.items()} == {i: (*r[1:], rank.get(i)) for i, r in rows.items()}
    assert resampling.resample(docs(spark, texts).limit(0), target).count() == 0


def test_resampling_draws_as_many_of_equal_rows_as_places_are_left(spark):
    same = spark.createDataFrame([(None, prose(30), "s", 1)] + [(1, "word " * 30, "s", 1)] * 99, "doc_id long, text string, shard string, digest int")
    drawn = resampling.resample(same, same.limit(0)).where("rank is not null").collect()
    assert sorted(r["rank"] for r in drawn) == [1, 2, 3, 4, 5]
