"""Corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotelake.llm import (byte_bpe, decontamination, exact_dedup, license_scan, line_dedup, lm_scores, sharding, simhash,
                           token_counts, toxicity)
from quotelake.llm.components import connected_components

SCHEMA = "doc_id long, text string, shard string, digest int"  # the last two clash with names the operators use
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")

RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 7))) for _ in range(400)]


def prose(n):
    return " ".join(RANDOM.choices(VOCABULARY, k=n))


ODD_TEXTS = [None, "", " \t\n", "one", "Two words", "x" * 3000, "é漢😀 'S it's <|endoftext|>", "a  b c\x1cd\n\n", prose(20_000)]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_duplicates(spark):
    texts = [*ODD_TEXTS, "two  words", "Two\nwords", "one", *["often"] * 30]
    frame = docs(spark, texts)
    same = {}
    for i, t in enumerate(texts):
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    got = by_id(exact_dedup.duplicate_groups(frame))
    for text, ids in same.items():
        for i in ids:
            assert tuple(got[i]) == (i, ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest())
    kept = exact_dedup.drop_exact_duplicates(frame.unionByName(frame))
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(ids[0] for ids in same.values())
    assert exact_dedup.duplicate_groups(frame.limit(0)).count() == 0


def test_sharding_moves_rows_only_to_the_new_shard(spark):
    frame = docs(spark, ODD_TEXTS + ["t"] * 2000)
    rows = sharding.shard_documents(frame, sharding.regular_topology(4, 2, 5)).collect()
    slots = {}
    for r in rows:
        assert r.grown_shard in (r.shard, 40)
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(40))
    assert 10 < sum(r.grown_shard == 40 for r in rows) < 120
    heavy = [sharding.Shard("a", "r", 0, 3.0), sharding.Shard("b", "r", 1, 1.0)]
    counts = {r.shard: r["count"] for r in sharding.with_shard(spark.range(4000), "id", heavy).groupBy("shard").count().collect()}
    assert 2850 < counts[0] < 3150


def test_licences_match_whatever_their_case_and_spelling(spark):
    from quotelake.llm.license_texts import FULL_TEXTS

    shouted = "Copyright (c) 2020 Made Up\n" + FULL_TEXTS["MIT"].upper().replace("LICENSE", "LICENCE")
    texts = [*ODD_TEXTS, shouted, "Some prose.\nreleased under the MIT Licence!\nMore.", "the MIT License is mentioned here"]
    n = len(ODD_TEXTS)
    got = {(r.doc_id, r.license_id, r.scope) for r in license_scan.scan_licenses(docs(spark, texts)).collect()}
    assert got == {(n, "MIT", "document"), (n + 1, "MIT", "line")}


@pytest.mark.skipif(not os.path.isdir("/usr/share/common-licenses"), reason="no licence texts on this machine")
def test_long_licences_are_known_by_default(spark):
    files = {"Apache-2.0": "Apache-2.0", "GPL-2.0": "GPL-2", "GPL-3.0": "GPL-3", "LGPL-3.0": "LGPL-3", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    texts = []
    for name in files.values():
        with open(f"/usr/share/common-licenses/{name}", encoding="utf-8") as f:
            texts.append(f.read())
    rows = license_scan.scan_licenses(docs(spark, texts)).where("scope = 'document'").collect()
    assert sorted((r.doc_id, r.license_id, r.occurrences) for r in rows) == [(i, name, 1) for i, name in enumerate(files)]


def test_tiling_finds_reordered_items(spark):
    a, b, c = prose(12), prose(10), prose(9)
    items = spark.createDataFrame([(1, f"{a} {b} {c}"), (2, prose(30)), (3, None), (4, "too short")], "item_id int, text string")
    texts = [*ODD_TEXTS, f"{prose(50)} {c} {prose(9)} {a.upper()}, {prose(5)} {b}", prose(300), f"{prose(40)} {c}"]
    n = len(ODD_TEXTS)
    found = decontamination.find_benchmark_items(docs(spark, texts), items, block_words=20).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(n, 1)] and found[0].coverage == 1.0
    clean = decontamination.drop_contaminated(docs(spark, texts), items)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {n} and clean.columns == docs(spark, []).columns


@needs_tokenizers
def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = by_id(token_counts.count_tokens(docs(spark, ODD_TEXTS), path, 10))
    for i, t in enumerate(ODD_TEXTS):
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((t or "").encode()), n > 10)


@needs_tokenizers
def test_byte_bpe_equals_the_library_and_decodes(spark):
    import tiktoken

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("t", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    got = by_id(byte_bpe.encode_texts(docs(spark, ODD_TEXTS), path))
    for i, t in enumerate(ODD_TEXTS):
        ids = library.encode_ordinary(t or "")
        assert (got[i].ids, got[i].n_tokens, got[i].decoded) == (ids, len(ids), t or "")


def _naive_fingerprint(text):
    from xxhash import xxh64_intdigest

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_link_as_all_pairs_would(spark):
    base = prose(400).split()
    near = []
    for _ in range(60):
        changed = list(base)
        changed[RANDOM.randrange(400)] = RANDOM.choice(VOCABULARY)
        near.append(" ".join(changed))
    texts = [*ODD_TEXTS[:-1], *near, *near[:5], *(prose(30) for _ in range(60))]
    prints = [_naive_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    got = by_id(simhash.near_duplicate_groups(docs(spark, texts)))
    assert [(got[i].fingerprint, got[i].component_id) for i in range(len(texts))] == [(f"{p:016x}", g) for p, g in zip(prints, group)]
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs(spark, texts)).collect()} == set(group)


def test_tree_shards_meet_every_linked_pair():
    import numpy as np

    rng = np.random.default_rng(1)
    points = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    flips = np.array([np.bitwise_or.reduce([np.uint64(1) << np.uint64(b) for b in rng.choice(64, 3, False)]) for _ in points])
    both = np.concatenate((points, points ^ flips))
    met = np.zeros(len(points), bool)
    for half in (simhash.LOW_HALF, simhash.HIGH_HALF):
        tree = simhash.build_tree(points[:500], half, 3, 20)
        for _, at, own in simhash.route(tree, both, np.ones(len(both), bool)):
            assert own.sum() <= len(at)
            here = np.zeros(len(both), bool)
            here[at] = True
            met |= here[:3000] & here[3000:]
    assert met.all()


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 30)}}


def test_toxicity_learns_words_it_was_shown(spark):
    texts = [*ODD_TEXTS, *(prose(40) + (" grumblefoot" if i % 3 == 0 else "") for i in range(900))]  # made-up insult
    n = len(ODD_TEXTS)
    frame = docs(spark, texts)
    labels = spark.createDataFrame([(i, int((i - n) % 3 == 0)) for i in range(n, n + 600)] + [(0, None), (10**6, 1)], "doc_id long, toxic int")
    model = toxicity.train(frame, labels)
    got = by_id(toxicity.score_toxicity(frame, model))
    assert all((got[i].score >= toxicity.THRESHOLD) == ((i - n) % 3 == 0) for i in range(n + 600, n + 900))
    assert all(0 <= r.score <= 1 for r in got.values()) and len(model[0]) < 200
    assert toxicity.drop_toxic(frame, model).columns == frame.columns


def test_repeated_passages_leave_one_copy(spark):
    passage, lines = prose(60), "\n".join(prose(8) for _ in range(12))
    texts = [*ODD_TEXTS[:-1], f"{prose(5)}\n{passage}\nend a", f"{passage}\nend b", f"x\n{lines}\ny", f"{lines}\nz", "short\nown"]
    n = len(ODD_TEXTS) - 1
    got = by_id(line_dedup.remove_repeated_chunks(docs(spark, texts)))
    assert [got[i].text for i in range(n + 1)] == texts[:n + 1] and got[n + 1].text == "end b" and got[n + 2].text == texts[n + 2]
    assert got[n + 3].removed_lines == 12 and got[n + 3].text == "z" and got[n + 4].text == "short\nown"


def test_passages_of_a_few_lines_go_whatever_stands_around_them(spark):
    texts, left = [], []
    for sizes in [(25, 25), (10, 45, 3), (49, 1), (12, 13, 14, 15), (3, 60, 4), (10,) * 5] * 5:
        passage = "\n".join(prose(n) for n in sizes)
        for copy in range(3):
            before, after = prose(9), "\n".join(prose(8) for _ in range(copy))
            texts.append(f"{before}\n{passage}\n{after}")
            left.append(f"{before}\n{after}" if copy else texts[-1])
    line = prose(25)
    texts += ["\n".join([line] * 5), prose(20) + "\n" + prose(29)]
    left += [f"{line}\n{line}", texts[-1]]
    got = by_id(line_dedup.remove_repeated_chunks(docs(spark, texts)))
    assert [got[i].text for i in range(len(texts))] == left


@needs_tokenizers
def test_language_model_prefers_text_like_its_training(spark):
    order = [VOCABULARY[i:i + 4] for i in range(0, 80, 4)]
    like = lambda: " ".join(" ".join(RANDOM.choice(order)) for _ in range(30))
    texts = [*ODD_TEXTS[:-1], *(like() for _ in range(300)), " ".join(RANDOM.sample(like().split(), 120))]
    held_out = F.col("doc_id") >= len(texts) - 20
    got = by_id(lm_scores.score_texts(docs(spark, texts), held_out, os.path.join(TOKENIZERS, "piece_bpe_32k.model")))
    assert len(got) == len(texts) and all(r.score < 0 for r in got.values())
    assert got[0].n_tokens == 1 and got[0].base_score == got[1].base_score
    usual, shuffled = got[len(texts) - 2], got[len(texts) - 1]
    assert usual.held_out and usual.score > shuffled.score and usual.score > usual.base_score


@needs_tokenizers
def test_distributions_are_fitted_on_all_training_texts(spark):
    import numpy as np

    from quotelake.llm.attention import MIXTURE, AttentionModel

    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    texts = [prose(60) for _ in range(40)]
    subwords = lm_scores.Subwords(tokenizer.value)
    ids = np.concatenate([subwords.flat(lm_scores.words_of(t.encode()))[0] for t in texts])
    frequency = 0.1 + np.bincount(ids, minlength=subwords.end + 1)
    model = lm_scores._loaded(lm_scores.fit_model(docs(spark, texts), tokenizer, sample_windows=0))
    untrained = AttentionModel((frequency / frequency.sum()).astype(np.float32))
    counts = np.zeros((subwords.end + 1, MIXTURE))
    for t in texts:
        untrained.add_expected_counts(*lm_scores.windows([subwords.flat(lm_scores.words_of(t.encode()))[0]], subwords.start)[:2], counts)
    untrained.refit(counts)
    assert np.allclose(model.mixture, untrained.mixture, atol=1e-6) and round(counts.sum()) == len(ids)


@needs_tokenizers
def test_attention_learns_from_every_training_text(spark):
    import numpy as np

    from quotelake.llm.attention import AttentionModel

    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    texts = [prose(60) for _ in range(40)]
    subwords = lm_scores.Subwords(tokenizer.value)
    read = np.unique(np.concatenate([subwords.flat(lm_scores.words_of(t.encode()))[0][:-1] for t in texts]))
    model = lm_scores._loaded(lm_scores.fit_model(docs(spark, texts), tokenizer, sample_texts=1))
    untrained = AttentionModel(np.full(subwords.end + 1, 1 / (subwords.end + 1), np.float32))
    assert (model.tables["own"] != untrained.tables["own"])[read].any(axis=1).all()


@needs_tokenizers
def test_base_scores_equal_counted_words(spark):
    texts = [*ODD_TEXTS, *(prose(RANDOM.randint(1, 40)) for _ in range(60)), "Two TWO words", "never-seen-word"]
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"] for t in texts]
    counts = Counter(w for i, ws in enumerate(words) if i % 3 for w in ws)
    n, v = sum(counts.values()), len(counts)
    got = by_id(lm_scores.score_texts(docs(spark, texts), F.col("doc_id") % 3 == 0, os.path.join(TOKENIZERS, "piece_bpe_32k.model"), sample_texts=20))
    for i, ws in enumerate(words):
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws)
        assert tuple(got[i])[:5] == (i, i % 3 == 0, len(ws), sum(counts[w] > 0 for w in ws), n)
        assert abs(got[i].base_score - base) < 1e-6 * abs(base)


def test_model_scores_each_subword_once_and_sums_to_one():
    import numpy as np

    from quotelake.llm.attention import CONTEXT, AttentionModel, windows

    ids = np.arange(100, dtype=np.int32) % 7
    inputs, targets, owner = windows([ids, ids[:1]], 7)
    assert targets[owner == 0][targets[owner == 0] >= 0].tolist() == ids.tolist()
    model = AttentionModel(np.full(8, 1 / 8, np.float32))
    row = inputs[:1]
    each = [10 ** model.log10(row, np.array([[t] + [-1] * 31]))[0] for t in range(8)]
    assert abs(sum(each) - 1) < 1e-4 and row.shape[1] == CONTEXT + 31


@pytest.mark.parametrize("largest", [40, 40_000])
def test_rows_are_summed_by_id(largest):
    import numpy as np

    from quotelake.llm.attention import sums_by_id

    random = np.random.default_rng(3)
    ids, rows = random.choice([-1, *range(30), largest], (9, 8)).astype(np.int32), random.normal(size=(9, 8, 5)).astype(np.float32)
    used, total = sums_by_id(ids, rows)
    assert used.tolist() == sorted({*ids.ravel().tolist()} - {-1})
    assert np.allclose(total, [rows[ids == i].sum(axis=0) for i in used], atol=1e-5)
    assert len(sums_by_id(ids[:0], rows[:0])[0]) == 0 == len(sums_by_id(np.full(4, -1), rows[0, :4])[0])


def test_model_scores_equal_plain_attention():
    import numpy as np

    from quotelake.llm.attention import MIXTURE, AttentionModel, windows

    random = np.random.default_rng(5)
    ids = [random.integers(0, 50, n).astype(np.int32) for n in (1, 31, 33, 700)]
    inputs, targets, _ = windows(ids, 50)
    model = AttentionModel(np.full(51, 1 / 51, np.float32))
    for name, table in model.tables.items():
        model.tables[name] = random.normal(0, 2, table.shape).astype(np.float32)
    model.near = random.normal(0, 1, model.near.shape).astype(np.float32)
    share = model._forward(inputs)[-1] * model.mixture[targets]
    plain = np.where(targets >= 0, np.log10(share.sum(axis=-1)), 0).sum(axis=1)
    assert np.allclose(model.log10(inputs, targets), plain, rtol=1e-4)
    expected, counts = np.zeros((2, 51, MIXTURE))
    np.add.at(expected, targets[targets >= 0], (share / share.sum(axis=-1, keepdims=True))[targets >= 0])
    model.add_expected_counts(inputs, targets, counts)
    assert np.allclose(counts, expected, rtol=1e-3, atol=1e-4)


def test_licences_match_with_any_title_or_none_and_on_one_line(spark):
    from quotelake.llm.license_texts import FULL_TEXTS

    titles = {"MIT": ["", "MIT License\n", "The MIT License\n", "The MIT License (MIT)\n\n"], "ISC": ["", "ISC License\n", "The ISC Licence\n"],
              "BSD-3-Clause": ["", "BSD 3-Clause License\n", "The 3-Clause BSD License\n"], "BSD-2-Clause": ["", "Simplified BSD License\n"]}
    cases = [(name, f"{title}Copyright (c) 2020 Made Up, Inc. All rights reserved.\n\n{FULL_TEXTS[name].removeprefix('MIT License')}")
             for name, several in titles.items() for title in several]
    cases += [(name, "Copyright (c) 2020 Made Up. " + " ".join(FULL_TEXTS[name].removeprefix("MIT License").split())) for name in titles]
    cases.append(("MIT", "(c) 2020 Made Up. Released under the MIT License."))
    got = license_scan.scan_licenses(docs(spark, [text for _, text in cases])).where("scope = 'document'").collect()
    assert sorted((r.doc_id, r.license_id, r.occurrences) for r in got) == [(i, name, 1) for i, (name, _) in enumerate(cases)]


def test_stages_keep_columns_that_clash_and_rows_without_an_id(spark):
    item, near = prose(40), prose(300)
    schema = "doc_id long, text string, contaminated_id int, staying_id int, key string, row string"
    rows = [(None, f"{prose(20)} {item}"), (None, "clean " + prose(30)), (1, near), (None, near), (2, f"{item} {prose(9)}"), (3, None), (None, "")]
    frame = spark.createDataFrame([(*r, 1, 1, "k", "r") for r in rows], schema)
    clean = decontamination.drop_contaminated(frame, spark.createDataFrame([(1, item)], "item_id int, text string"))
    assert clean.columns == frame.columns and sorted(r.text or "" for r in clean.collect()) == sorted(["", "", rows[1][1], near, near])
    apart = simhash.drop_near_duplicates(frame)
    assert apart.columns == frame.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in apart.collect()) == sorted([(0, rows[0][1]), (0, rows[1][1]), (1, near), (2, rows[4][1]), (3, "")])


def test_long_repeated_texts_lose_their_lines_in_one_pass(spark):
    text = "\n".join(f"line {i} of a long made-up list" for i in range(60_000))
    got = by_id(line_dedup.remove_repeated_chunks(docs(spark, [text, text])))
    assert (got[0].text, got[1].text, got[1].removed_lines) == (text, "", 60_000)
