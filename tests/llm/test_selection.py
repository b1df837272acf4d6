"""Collocations, resampling towards a target and packing, against
brute-force versions on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adpulse.llm import checksums, packing, phrases, targets, wordends

SCHEMA = "doc_id long, text string, lang string, n int, score string, sequence_id string, length int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame([(*row, 1, "clash", "clash", 7) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Few different words, so that phrases repeat; odd rows among them."""
    draw = random.Random(4)
    words = ["red", "Fox", "élan", "it's", "a\x00b", "12", "Straße", "中文", "new", "york"]
    rows = []
    for i in range(60):
        parts = draw.choices(words, range(1, 11), k=draw.randint(0, 60))
        rows.append((i, "".join(p + draw.choice([" ", " ", " ", "\t ", ", ", ".\n", "; "]) for p in parts), draw.choice(["en", "de", None])))
    return [*rows, (60, None, "en"), (61, "", None), (62, " \t\n", "fr"), (63, "new york " * 3000, "en"), (64, rows[3][1], "en"),
            (65, rows[3][1], "en"), (66, "single", "it")]


def plain_collocations(rows, support, top, absorbed=100):
    found, total = {}, Counter()
    for _, text, lang in rows:
        counts = found.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                counts.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in found.items():
        n, best = total[lang], []
        chosen = {p: a for p, a in counts.items() if len(p) > 1 and a >= support}
        for p, a in chosen.items():
            cuts = [(1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if not any(len(q) > len(p) and 100 * b >= absorbed * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                       for q, b in chosen.items()):
                best.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("support, shard_bytes, absorbed", [(5, 1 << 20, 100), (5, 700, 100), (2, 1, 60)])
def test_collocations_match_counting_all(spark, texts, support, shard_bytes, absorbed):
    docs = frame(spark, texts).repartition(5)
    got = phrases.find_collocations(docs, support, top=40, absorbed_percent=absorbed, shard_bytes=shard_bytes)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_collocations(texts, support, 40, absorbed)


def test_collocations_of_nothing(spark, texts):
    assert phrases.find_collocations(frame(spark, texts[:0])).collect() == []
    assert phrases.find_collocations(frame(spark, texts[-2:])).collect() == []


def test_substring_crcs_match_zlib():
    data = np.random.default_rng(3).integers(0, 256, 5000, dtype=np.uint8)
    begin, end = np.sort(np.random.default_rng(4).integers(0, 5001, (2, 900)), axis=0)
    begin, end = np.append(begin, [0, 256, 5000]), np.append(end, [5000, 512, 5000])
    got = checksums.RunningCrc(data).of(begin, end)
    assert got.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(begin, end)]
    assert checksums.RunningCrc(data[:0]).of(np.zeros(1, int), np.zeros(1, int)).tolist() == [0]


def plain_sample(rows, target, percent, longest, min_words):
    def features(text):
        words = re.findall(r"[^\x00-/:-`{-\x7f]+", (text or "").translate(LOWER))
        return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10_000
                            for k in range(1, longest + 1) for i in range(len(words) - k + 1)]

    corpus, wanted = (Counter(f for r in part for f in features(r[1])[1]) for part in (rows, target))
    size, size_wanted = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (size + 10_000) / ((corpus[b] + 1) * (size_wanted + 10_000))))
    out, ranked = [], []
    for key, text, _ in rows:
        n, found = features(text)
        weight = sum(map(gain, found))
        drawn = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        out.append((key, len(found), weight, score))
        ranked += [(-score, key)] * (n >= min_words)
    rank = {key: i for i, (_, key) in enumerate(sorted(ranked)[:percent * len(ranked) // 100], 1)}
    return sorted((*row, rank.get(row[0])) for row in out)


@pytest.mark.parametrize("longest, percent", [(1, 10), (3, 50)])
def test_target_sample_matches_plain_loop(spark, texts, longest, percent):
    target = texts[5:9]
    got = targets.resample_to_target(frame(spark, texts).repartition(5), frame(spark, target), percent, longest, min_words=10)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == plain_sample(texts, target, percent, longest, 10)


def test_target_sample_of_nothing(spark, texts):
    nothing = frame(spark, texts[:0])
    assert targets.resample_to_target(nothing, nothing).collect() == []
    assert targets.resample_to_target(frame(spark, texts), nothing).count() == len(texts)


def test_encoder_equals_tokenizer(texts):
    bpe = wordends.load_word_bpe()
    odd = ["Don't 'SEA ..'s 12'll<|endoftext|>x <|ENDOFTEXT|>", "ΣΑΣ ẖ H̱ é, ,́ \x85b µª² İI", "'''t I'M", "\x1ca\x1fb c\x0bd", None, ""]
    all_texts = [t for _, t, _ in texts] + odd
    ids, ends = bpe.encode(pa.array(all_texts)[1:])
    for text, a, b in zip(all_texts[1:], ends[:-1], ends[1:]):
        assert ids[a:b].tolist() == bpe.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("window", [64, 4096])
def test_packed_pieces_give_all_texts_back(spark, texts, window):
    bpe = wordends.load_word_bpe()
    pieces = packing.cut_documents(frame(spark, texts), bpe, 2, window, 16).withColumn("Offset", F.lit("clash"))
    rows = packing.pack_pieces(pieces, window).collect()
    assert {r.doc_id for r in rows} == set(range(67))
    for key, text, _ in texts:
        own = sorted((r for r in rows if r.doc_id == key), key=lambda r: r.start)
        whole = b"".join(bytes(r.token_ids) for r in own)
        assert np.frombuffer(whole, "<u4").tolist() == [*bpe.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(whole) // 4}
    sequences: dict = {}
    for row in sorted(rows, key=lambda r: r.offset):
        filled = sequences.get(row.sequence_id, 0)
        assert row.offset == filled
        sequences[row.sequence_id] = filled + row.length
    assert max(sequences.values()) <= window
    assert len(sequences) <= sum(sequences.values()) // window + 2


def test_differencing_levels_sequences():
    sizes = np.random.default_rng(1).integers(1, 600, 3000)
    sequence, offset = packing.pack_group(sizes)
    sums = np.bincount(sequence, sizes)
    assert sums.max() <= 4096 and sums.max() - sums.min() < 40
    assert len(sums) <= math.ceil(sizes.sum() / 4096) + 1
    assert sorted(offset[sequence == 3]) == np.cumsum([0, *sizes[sequence == 3][np.argsort(offset[sequence == 3])]])[:-1].tolist()
