"""Operators on documents, against brute-force versions on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.llm import components, exact, jobs, mixing, near, passages, quality, ranking, tokens, toxicity
from adpulse.llm.words import mix
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, epoch int"
VOCABULARY = [f"word{i}" for i in range(3000)]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def edited(text: str, places: list[int]) -> str:
    words = text.split()
    for place in places:
        words[place] = "changed"
    return " ".join(words)


def frame(spark, texts: dict | list):
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(k, t, None, "s", None, "clash", 9) for k, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty and very long texts, repeated rows and a null key."""
    return frame(spark, [(1, None), (2, ""), (3, "Same Text"), (3, "Same Text"), (None, "same text"), (4, "ÄB"), (5, "äb"),
                         (6, prose(60_000, 1)), (7, "  \n"), (8, "one two")])


def test_exact_copies_match_grouping(spark, odd):
    got = exact.mark_copies(odd).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups: dict = {}
    for row in odd.collect():
        groups.setdefault(hashlib.sha256((row.text or "").translate(lower).encode()).hexdigest(), []).append(row.doc_id)
    want = sorted(((i, max((j for j in ids if j is not None), default=None), len(ids), digest)
                   for digest, ids in groups.items() for i in ids), key=repr)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=repr) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_full_filter_changes_nothing(spark, odd):
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    few, many = (exact.mark_copies(odd, slot_bits=b).select(columns).collect() for b in (1, 20))
    assert sorted(few, key=repr) == sorted(many, key=repr)


def test_drop_copies_leaves_one_row_of_each_text(spark, odd):
    kept = exact.drop_copies(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5, 6, 7, 8]


@pytest.mark.parametrize("job", [exact.mark_copies, near.near_duplicates, passages.shared_passages])
def test_empty_table(spark, job):
    assert job(frame(spark, [])).count() == 0


def test_components_of_a_random_graph(spark):
    draw = random.Random(4)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 440)]
    parent = {x: x for link in links for x in link}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    got = components.component_ids(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {x: root(x) for a, b in links if a != b for x in (a, b)}


def test_near_duplicates_form_classes(spark):
    base, other = prose(300, 1), prose(300, 2)
    texts = {10: base, 11: edited(base, [5]), 12: edited(base, [250]), 13: base.upper(), 20: other,
             21: edited(other, range(0, 300, 6)), 30: prose(300, 3), 31: "tiny text", 32: "tiny, text!", 40: None, 41: ""}
    got = {r.doc_id: (r.class_id, r.kept) for r in near.near_duplicates(frame(spark, texts)).collect()}
    assert {k: v[0] for k, v in got.items()} == {10: 10, 11: 10, 12: 10, 13: 10, 20: 20, 21: 21, 30: 30, 31: 31, 32: 31, 40: 40, 41: 41}
    assert sorted(k for k, v in got.items() if v[1]) == [10, 20, 21, 30, 31, 40, 41]


def test_pairs_within_a_fairly_similar_crowd(spark):
    """Every pair is alike, while all pairs are too far from the text they
    come from, and from each other."""
    base = prose(300, 1).split()
    texts = {0: " ".join(base)}
    for i in range(1, 40):
        own = [*base[:i * 6], *prose(55, 100 + i).split(), *base[i * 6 + 55:]]
        texts |= {i: " ".join(own), 100 + i: edited(" ".join(own), [2])}
    got = {r.doc_id: r.class_id for r in near.near_duplicates(frame(spark, texts)).collect()}
    assert got == {k: k % 100 for k in texts}


def test_near_duplicates_on_odd_rows(spark, odd):
    kept = near.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    # "äb" is "ÄB" in lower case; the row without a key stays.
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 2, 3, 3, 4, 6, 7, 8, None]


def test_weighted_samples_agree_as_often_as_sets_are_similar():
    draw = np.random.default_rng(2)
    keys, weight = np.sort(draw.integers(0, 1 << 48, 400, dtype=np.uint64)), draw.random(400) + 0.5
    heavier = np.where(np.arange(400) < 120, weight * 3, weight)
    begin = np.array([0])
    a, b = (near._samples(begin, keys, w, 4000) for w in (weight, heavier))
    assert abs((a == b).mean() - weight.sum() / heavier.sum()) < 0.03


def test_compact_windows_match_their_definition():
    draw = np.random.default_rng(0)
    for _ in range(100):
        first = np.concatenate([[0], np.cumsum(draw.integers(0, 40, 5))])
        hashes, width = draw.integers(0, 1 << 63, first[-1], dtype=np.uint64), int(draw.integers(1, 9))
        want = set()
        for a, b in zip(first[:-1], first[1:]):
            for node in range(a, b):
                begin, end = node, node + 1
                while begin > a and hashes[begin - 1] > hashes[node]:
                    begin -= 1
                while end < b and hashes[end] > hashes[node]:
                    end += 1
                if end - begin >= width:
                    want.add((node, begin, end))
        assert set(zip(*(x.tolist() for x in passages.compact_windows(hashes, first, width)))) == want


def test_shared_passages(spark):
    passage, short = prose(60, 5), prose(40, 6)
    texts = {1: f"{prose(200, 7)} {passage} {prose(90, 8)}", 2: f"{passage} {prose(80, 9)}", 3: f"{short} {prose(70, 10)}",
             4: f"{prose(70, 11)} {short}", 5: f"{prose(33, 12)} {edited(passage, [30])}", 6: None, 7: "", 8: prose(500, 13)}
    got = passages.shared_passages(frame(spark, texts)).collect()
    assert {r.doc_id for r in got} | {r.match_id for r in got} == {1, 2, 5}
    exact_pair = [r for r in got if (r.doc_id, r.match_id) == (2, 1)]
    assert [(r.begin_word, r.end_word, r.match_begin, r.match_end, r.similarity) for r in exact_pair] == [(0, 60, 200, 260, 1.0)]


def test_passages_side_by_side_in_one_document_only(spark):
    """Also in reverse order, of unequal length, and beside edited text."""
    a, b, long = prose(64, 5), prose(64, 6), prose(400, 7)
    texts = {1: f"{a} {b}", 2: f"{b} {prose(150, 8)} {a}", 3: f"{long} {prose(60, 9)}", 4: f"{prose(60, 9)} {prose(150, 10)} {long}",
             5: prose(160, 11), 6: edited(prose(160, 11), range(75, 160, 12))}
    got = {(r.doc_id, r.match_id, r.begin_word, r.end_word, r.match_begin, r.match_end)
           for r in passages.shared_passages(frame(spark, texts)).collect()}
    assert {(1, 2, 0, 64, 214, 278), (1, 2, 64, 128, 0, 64), (2, 1, 0, 64, 64, 128), (2, 1, 214, 278, 0, 64)} <= got
    assert {(3, 4, 0, 400, 210, 610), (3, 4, 400, 460, 0, 60), (4, 3, 0, 60, 400, 460), (4, 3, 210, 610, 0, 400)} <= got
    assert any(r[:3] == (5, 6, 0) and r[3] >= 75 for r in got)


@pytest.mark.parametrize("block", [1024, 3])
def test_passages_between_first_and_last_document(spark, monkeypatch, block):
    """The first and the last document hold versions unlike all others."""
    monkeypatch.setattr(passages, "BLOCK", block)
    texts = {}
    for i in range(0, 1000, 100):
        passage = prose(50, i)
        held = {1: edited(passage, [9, 10, 11]), 50: passage, 60: passage, 99: edited(passage, [38, 39, 40])}
        texts |= {i + k: f"{prose(80, 5000 + i + k)} {p} {prose(80, 7000 + i + k)}" for k, p in held.items()}
    got = {(*sorted((r.doc_id, r.match_id)), r.begin_word, r.end_word) for r in passages.shared_passages(frame(spark, texts)).collect()}
    assert got == {(i + 50, i + 60, 80, 130) for i in range(0, 1000, 100)}


def test_every_link_between_passages_joins_their_classes(spark):
    """Versions 50, 70, 55 and 60 differ by one word each from the one before,
    and from all others by more than the threshold allows."""
    edits = {1: [9, 10, 11], 50: [], 70: [25], 55: [12, 25], 60: [12, 25, 38], 99: [38, 39, 40]}
    texts = {i + k: f"{prose(80, 5000 + i + k)} {edited(prose(50, i), places)} {prose(80, 7000 + i + k)}"
             for i in range(0, 2000, 100) for k, places in edits.items()}
    rows = passages.shared_passages(frame(spark, texts)).collect()
    links = {(r.doc_id, r.match_id) for r in rows}
    for i in range(0, 2000, 100):
        assert {(i + a, i + b) for a, b in ((50, 70), (70, 55), (55, 60))} <= links
    assert {(r.doc_id, r.class_id, r.class_begin) for r in rows} == {
        (i + k, i + 50, 80) for i in range(0, 2000, 100) for k in (50, 55, 60, 70)}


def test_versions_too_unlike_are_ruled_out_before_they_are_aligned(monkeypatch):
    """Classes are those of all pairs, though few pairs are aligned."""
    draw = np.random.default_rng(1)
    base = draw.integers(1, 1 << 16, 121)
    words = np.where(draw.random((80, 121)) < 0.06, draw.integers(1, 1 << 16, (80, 121)), base).astype(np.uint64)
    near = np.maximum(sum(mix(words[:, k:k + 117] + np.uint64(k << 20)) for k in range(5)).astype(np.uint16), 1)
    aligned, shared = [], passages._shared
    monkeypatch.setattr(passages, "_shared", lambda *a: aligned.append(1) or shared(*a))
    docs = np.arange(80)

    def classes(pairs):
        part = docs.copy()
        for a, b in pairs:
            part[part == part[b]] = part[a]
        return {frozenset(np.flatnonzero(part == p).tolist()) for p in part}

    got = passages._partners(None, docs, docs.copy(), near, 46, 0.8)
    assert len(aligned) <= 2 * len(got) + 10
    every = [(a, b) for a in docs for b in docs[:a] if next(shared(near[a], near[b], [(0, 117)], 46, 0.8), None)]
    assert got and classes(got) == classes(every)


def test_passages_in_reverse_order():
    """Side by side in both documents, and once more further on."""
    a, b, other = (np.random.default_rng(i).integers(0, 1 << 60, 60, dtype=np.uint64) for i in range(3))
    here, there = np.concatenate([a, b]), np.concatenate([b, a, other, other, a])
    told = np.zeros(120, bool)
    for begin, end, *_ in passages._shared(here, there, [(0, 120)], 46, 0.8):
        told[begin:end] = True
    assert told.all()


def test_token_ids_are_the_librarys(spark, odd):
    draw = random.Random(3)
    signs = " \t\n\r\x1c\x85\xa0\u2003'''sdtmrelv.!#*Aé²½٣中😀\u0301\ufffd"
    texts = ["".join(draw.choice(signs) for _ in range(draw.randrange(15))) for _ in range(3000)]
    texts += [t + "<|endoftext|>" + t for t in texts[:300]]
    # Two words that any polynomial hash of 64 bits takes for one.
    twins = ["".join("ab"[i.bit_count() % 2 ^ first] for i in range(2048)) for first in (0, 1)]
    texts += [" ".join(twins), " ".join(twins[::-1])]
    rows = odd.union(frame(spark, enumerate(texts, 100)))
    bpe = tokens.load_bpe()
    got = tokens.decode_ids(tokens.encode_texts(rows, bpe, table_size=200), bpe).select("text", "token_ids", "decoded").collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert len(got) == rows.count()
    for row in got:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == (row.text or "")


def test_kth_largest_is_exact(spark):
    values = [random.Random(1).gauss(0, 100) for _ in range(999)] + [5.0] * 50
    rows = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    for share in (0.001, 0.3, 0.77, 1.0):
        assert ranking.kth_largest(rows, "v", share) == sorted(values, reverse=True)[int(np.ceil(share * len(values))) - 1]
    assert ranking.kth_largest(rows.limit(0), "v", 0.5) == float("inf")


def test_budget_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 100), ("b", "x", 1000), ("b", "y", 1000)], "d string, s string, tokens long")
    weights = {("a",): 1, ("b",): 1, ("a", "x"): 1, ("a", "y"): 1, ("b", "x"): 3, ("b", "y"): 1}
    quota = {(r.d, r.s): round(r.quota) for r in mixing.share_budget(leaves, ["d", "s"], 160, weights, max_epochs=1).collect()}
    assert quota == {("a", "x"): 10, ("a", "y"): 70, ("b", "x"): 60, ("b", "y"): 20}
    quota = {(r.d, r.s): round(r.quota) for r in mixing.share_budget(leaves, ["d", "s"], 400, weights, max_epochs=1).collect()}
    assert quota == {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 218, ("b", "y"): 72}


def test_mix_takes_whole_epochs_and_a_prefix(spark):
    docs = spark.createDataFrame([(i, "x" * 40, "en" if i < 100 else None) for i in range(400)], "doc_id long, text string, lang string")
    taken = mixing.mix_sources(docs, ["lang"], 1.0, {("en",): 0.625, (None,): 0.375}).groupBy("lang", "doc_id").agg(F.max("epoch").alias("n")).toPandas()
    en, other = taken[taken.lang == "en"], taken[taken.lang.isna()]
    assert len(en) == 100 and en.n.sum() == 250 and set(en.n) == {2, 3}
    assert len(other) == 150 and set(other.n) == {1}


def test_mix_of_odd_rows(spark, odd):
    mixed = mixing.mix_sources(odd, ["lang", "source"], 1.0)
    assert mixed.columns == [*(c for c in odd.columns if c != "epoch"), "epoch"]
    assert mixed.count() == odd.count()
    assert mixing.mix_sources(odd.limit(0), ["lang"], 1.0).count() == 0


def test_best_runs_match_repeated_search():
    def search(scores, at=0):
        """The best run, then the same on either side of it."""
        best = max(((sum(scores[a:b]), -a, -b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        a, b = -best[1], -best[2]
        return search(scores[:a], at) + [(at + a, at + b, best[0])] + search(scores[b:], at + b)

    draw = random.Random(5)
    for _ in range(200):
        scores = [draw.gauss(-0.2, 1) for _ in range(draw.randrange(15))]
        total = np.concatenate([[0], np.cumsum(scores)]) if scores else np.zeros(1)
        up = [i for i, s in enumerate(scores) if s > 0]
        got = [(up[a], up[b] + 1, s) for a, b, s in toxicity.best_runs([total[i] for i in up], [total[i + 1] for i in up])]
        assert [g[:2] for g in got] == [w[:2] for w in search(scores)]
        assert np.allclose([g[2] for g in got], [w[2] for w in search(scores)])


def test_toxicity_holds_on_unseen_documents(spark):
    got = jobs.toxic_documents(spark, data_dir("sf0.01"))
    labels = spark.read.parquet(data_dir("sf0.01") + "/labels.parquet")
    held = got.where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("right"), F.count("*").alias("n")).first()
    assert got.count() == 1000 and held.n > 50 and held.right > 0.93


def test_toxicity_of_odd_rows(spark, odd):
    model = toxicity.fit_toxicity(odd, spark.createDataFrame([(3, 1), (6, 0), (None, 1), (8, None)], "doc_id long, toxic int"))
    scores = [r.toxicity for r in toxicity.score_toxicity(odd, model).collect()]
    assert len(scores) == 10 and all(0 <= s <= 1 for s in scores)


def test_quality_keeps_good_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    labels = spark.read.parquet(data_dir("sf0.01") + "/labels.parquet")
    share = {r.quality: r.kept for r in jobs.select_quality(docs, labels).join(labels, "doc_id")
             .groupBy("quality").agg(F.avg(F.col("selected").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.97 and share[0] < 0.2


def test_quality_of_odd_rows(spark, odd):
    drawn = quality.resample(odd, quality.fit_ratio(odd, odd.limit(0)), 1.0)
    assert drawn.where("selected").count() == 10
