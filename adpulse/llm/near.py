"""Near-duplicate documents by weighted MinHash.

A document is a weighted set of its five-word shingles: how often each occurs
times the mean inverse document frequency of its words.  (The frequency of
the shingles themselves would make the members of a large group of copies
look common, and so unlike each other.)  Improved consistent weighted
sampling turns the set into samples that two documents share as often as
their weighted Jaccard similarity; documents that agree in a whole band of
samples are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.bloom import among
from adpulse.llm.components import component_ids
from adpulse.llm.tally import tally
from adpulse.llm.words import find_words, mix, row_digests, row_of, shingles, text_blocks
from adpulse.session import cut_lineage

SLOTS = 1 << 18
#: Bands, and samples per band, of the first and the second comparison.
BANDS, LONG_BANDS = (12, 4), (32, 8)
_HASH_BITS = np.uint64(48)
#: Documents of a bucket whose samples are compared at once.
BLOCK = 512


def _gamma_pairs() -> np.ndarray:
    """65,536 pairs of independent draws from Gamma(2, 1): one as it is, one
    as its logarithm."""
    grid = np.linspace(0, 30, 300_001)
    quantiles = np.interp((np.arange(65536) + 0.5) / 65536, 1 - (1 + grid) * np.exp(-grid), grid)
    return (quantiles + 1j * np.log(np.random.default_rng(5).permutation(quantiles))).astype(np.complex64)


_GAMMA = _gamma_pairs()


def word_rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency per slot of hashed words, over all texts."""

    def add(batch, totals):
        for block in text_blocks(batch.column(0)):
            words = find_words(block)
            held = np.unique(row_of(words.first) * SLOTS + (words.hashes % np.uint64(SLOTS)).astype(np.int64))
            totals[:SLOTS] += np.bincount(held % SLOTS, minlength=SLOTS)
            totals[SLOTS] += len(words.first) - 1

    totals = tally(texts, add, SLOTS + 1)
    return np.log1p((totals[SLOTS] + 1) / (totals[:SLOTS] + 1)).astype(np.float32)


def weighted_sets(texts: pa.Array, rarity: np.ndarray):
    """Per block of texts: (words, rows that have words, where each one's set
    begins, shingle hashes in order, their weights)."""
    for block in text_blocks(texts, 1 << 17):
        words = find_words(block)
        runs = shingles(words)
        rare = np.concatenate([[0], np.cumsum(rarity[(words.hashes % np.uint64(SLOTS)).astype(np.int64)], dtype=float)])
        weight = (rare[runs.end] - rare[runs.begin]) / np.maximum(runs.end - runs.begin, 1)
        # Rows of a block are few enough to stand above 48 bits of hash.
        keys = (row_of(runs.first).astype(np.uint64) << _HASH_BITS) | (runs.hashes >> np.uint64(16))
        order = np.argsort(keys)
        keys, weight = keys[order], weight[order]
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
        weight = np.add.reduceat(weight, new) if len(new) else weight
        keys = keys[new]
        rows = (keys >> _HASH_BITS).astype(int)
        begins = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]])) if len(rows) else np.empty(0, int)
        yield block, words, rows[begins], begins, keys & np.uint64((1 << 48) - 1), weight


def _samples(begins: np.ndarray, keys: np.ndarray, weight: np.ndarray, count: int) -> np.ndarray:
    """``count`` consistent weighted samples of each set, one column each."""
    out = np.empty((len(begins), count), np.uint64)
    factors = np.random.default_rng(11).integers(1, 1 << 63, count, dtype=np.uint64) | np.uint64(1)
    log_weight = np.log(weight).astype(np.float32)
    sizes = np.diff(np.append(begins, len(keys)))
    owner = np.repeat(np.arange(len(begins)), sizes)
    for k in range(count):
        bits = keys * factors[k]
        drawn = _GAMMA.take((bits >> np.uint64(48)).view(np.int64), mode="clip")
        start = bits.view(np.uint32)[::2].astype(np.float32) * np.float32(2 ** -32)
        step = np.floor(log_weight / drawn.real + start)
        value = drawn.imag - drawn.real * (step - start + 1)
        least = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, begins), sizes))
        chosen = least[np.searchsorted(owner[least], np.arange(len(begins)))]
        out[:, k] = mix(keys[chosen] * np.uint64(1 << 10) + step[chosen].astype(np.int64).astype(np.uint64))
    return out


def _signatures(docs: DataFrame, rarity, bands: int, rows: int) -> DataFrame:
    """(doc, d1, d2, bands, samples): a digest of each text's words, its band
    hashes and one byte of each sample."""

    def sign(batches):
        for batch in batches:
            digests = np.zeros((batch.num_rows, 2), np.int64)
            signed: list = [[]] * batch.num_rows
            drawn: list = [b""] * batch.num_rows
            for block, words, held, begins, keys, weight in weighted_sets(batch.column(1), rarity.value):
                at = block.rows[0]
                digests[at:block.rows[1]] = np.stack(row_digests(words), axis=1).view(np.int64)
                if not len(held):
                    continue
                samples = _samples(begins, keys, weight, bands * rows).reshape(len(held), bands, rows)
                hashes = np.arange(bands, dtype=np.uint64)[None, :]
                for k in range(rows):
                    hashes = mix(hashes * np.uint64(31) + samples[:, :, k])
                short = samples.reshape(len(held), -1).astype(np.uint8)
                for row, own, sample in zip(held.tolist(), hashes.view(np.int64), short):
                    signed[at + row] = own
                    drawn[at + row] = sample.tobytes()
            yield pa.record_batch([batch.column(0), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                                   pa.array(signed, pa.list_(pa.int64())), pa.array(drawn, pa.binary())],
                                  ["doc", "d1", "d2", "bands", "samples"])

    return docs.mapInArrow(sign, "doc long, d1 long, d2 long, bands array<long>, samples binary")


def _meetings(signed: DataFrame) -> DataFrame:
    """(bucket, doc, hub) for every document of a bucket that others share.
    The hub is the one that meets most others over all buckets."""
    members = signed.select("doc", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = cut_lineage(members.join(crowded, "bucket"))
    met = members.groupBy("doc").agg(F.sum("n").alias("met"))
    ranked = F.struct("met", F.negative("doc").alias("least"))
    hubs = members.join(met, "doc").groupBy("bucket").agg(F.max(ranked).alias("top"))
    return cut_lineage(members.join(hubs, "bucket").select("bucket", "doc", F.negative("top.least").alias("hub")))


def _block_links(table: pa.Table, rarity: np.ndarray, threshold: float, least: float) -> pa.Table:
    """(a, b): classes that hold like documents, within a block or between two,
    once for each document and class it is like.  Only pairs that share ``least`` of
    their samples are compared."""
    block, part, doc = (table[c].to_numpy() for c in ("own", "component", "doc"))
    samples = np.frombuffer(b"".join(table["samples"].to_pylist()), np.uint8).reshape(len(doc), -1)
    one = block == block[0]
    here, there = np.flatnonzero(one), np.flatnonzero(one if one.all() else ~one)
    sets: dict = {}

    def weights(row: int):
        if row not in sets:
            _, _, _, _, keys, weight = next(weighted_sets(table["text"].slice(row, 1), rarity))
            sets[row] = keys, weight, weight.sum()
        return sets[row]

    links = []
    for i in here:
        others = there[part[there] != part[i]]
        shared = (samples[others] == samples[i]).mean(axis=1)
        order = np.argsort(-shared)[:np.count_nonzero(shared >= least)]
        joined = set()
        for j in others[order].tolist():
            if part[j] in joined:
                continue
            (ka, wa, ta), (kb, wb, tb) = weights(int(i)), weights(j)
            _, ia, ib = np.intersect1d(ka, kb, assume_unique=True, return_indices=True)
            common = np.minimum(wa[ia], wb[ib]).sum()
            if common >= threshold * (ta + tb - common):
                joined.add(part[j])
                links.append((part[i], part[j]))
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _across_classes(meetings: DataFrame, signed: DataFrame, texts: DataFrame, classes: DataFrame, rarity, threshold: float) -> DataFrame:
    """(a, b): classes to be joined, because they hold like documents that
    share a bucket.

    A bucket's largest class is never compared with itself: its blocks only
    meet those of the bucket's other documents.
    """
    members = (meetings.select("bucket", "doc").join(classes, "doc", "left")
               .withColumn("component", F.coalesce("component", "doc")))
    parts = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = (parts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"),
                                         F.count("*").alias("parts")).where("parts > 1")
             .select("bucket", F.col("main.component").alias("main"), F.ceil(F.col("main.n") / BLOCK).alias("mains"),
                     F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("rests")))
    is_main = F.col("component") == F.col("main")
    own = F.when(is_main, F.col("rests") + F.pmod(F.xxhash64("doc"), F.col("mains"))).otherwise(F.pmod(F.xxhash64("doc"), F.col("rests")))
    last = F.when(is_main, F.col("rests")).otherwise(F.col("rests") + F.col("mains")) - 1
    placed = (members.join(mixed, "bucket").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
              .select("bucket", "doc", "component", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
              .join(signed.select("doc", "samples"), "doc").join(texts, "doc"))
    # The share of equal samples strays this far below the similarity in 0.1% of pairs.
    least = threshold - 3 * np.sqrt(threshold * (1 - threshold) / (LONG_BANDS[0] * LONG_BANDS[1]))
    return (placed.groupBy("bucket", "low", "high")
            .applyInArrow(lambda table: _block_links(table, rarity.value, threshold, least), "a long, b long"))


def _compared(meetings: DataFrame, texts: DataFrame, rarity) -> DataFrame:
    """(doc, hub, similarity): weighted Jaccard similarity of the whole texts."""
    pairs = meetings.where("doc <> hub").select("doc", "hub").distinct()
    others = texts.select(F.col("doc").alias("hub"), F.col("text").alias("hub_text"))

    def compare(batches):
        for batch in batches:
            # In parts of about 1 MB, however long the texts are.
            sizes = pc.add(pc.binary_length(batch.column("text")), pc.binary_length(batch.column("hub_text")))
            full = np.flatnonzero(np.diff(np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64) >> 20)) + 1
            edges = np.unique([0, *full, batch.num_rows]).tolist()
            for at, after in zip(edges[:-1], edges[1:]):
                part = batch.slice(at, after - at)
                sides = []
                for name in ("text", "hub_text"):
                    keys, weights = [], []
                    for block, _, held, begins, hashes, weight in weighted_sets(part.column(name), rarity.value):
                        row = np.repeat(held + block.rows[0], np.diff(np.append(begins, len(hashes))))
                        keys.append((row.astype(np.uint64) << _HASH_BITS) | hashes)
                        weights.append(weight)
                    sides.append((np.concatenate(keys), np.concatenate(weights)))
                (ka, wa), (kb, wb) = sides
                _, ia, ib = np.intersect1d(ka, kb, assume_unique=True, return_indices=True)
                n = part.num_rows
                total = [np.bincount((k >> _HASH_BITS).astype(int), w, n) for k, w in sides]
                shared = np.bincount((ka[ia] >> _HASH_BITS).astype(int), np.minimum(wa[ia], wb[ib]), n)
                union = np.maximum(total[0] + total[1] - shared, 1e-9)
                yield pa.record_batch([part.column("doc"), part.column("hub"), pa.array(shared / union)],
                                      ["doc", "hub", "similarity"])

    return cut_lineage(pairs.join(texts, "doc").join(others, "hub").select("doc", "hub", "text", "hub_text")
                       .mapInArrow(compare, "doc long, hub long, similarity double"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``(key, class_id, kept)`` for every distinct key of ``docs``.

    Documents of similarity ``threshold`` or more are linked; a class is
    everything links reach, named after its smallest key, and that document is
    the one kept.  Texts are compared by their words in lower case; those with
    the same words are one text, compared once.  Texts without words and rows
    without a key are alone in their class.

    In each band's bucket all members are compared with the one that meets
    most others.  Where some are unlike it, the bucket's documents are hashed
    again in longer bands, which tell near from fairly similar texts.  Most
    links are found at one comparison per member; what still shares a bucket
    but no class is compared in blocks: by samples, and whole where these are close.
    The first banding misses a pair of similarity 0.8 with a chance of 0.2%, the second with 0.3%.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("text"))
    rarity = spark.sparkContext.broadcast(word_rarity(docs.select("text")))
    signed = cut_lineage(_signatures(docs, rarity, *BANDS).drop("samples"))
    worded = signed.where("doc is not null and size(bands) > 0")
    distinct = cut_lineage(worded.groupBy("d1", "d2").agg(F.min("doc").alias("doc"), F.first("bands").alias("bands")))
    meetings = _meetings(distinct)
    # Few documents meet any other: only their texts are shuffled.
    met = meetings.select("doc").distinct()
    texts = cut_lineage(docs.where(among(F.col("doc"), met)).join(met, "doc", "left_semi"))
    found = _compared(meetings, texts, rarity)
    unlike = meetings.join(found.where(F.col("similarity") < threshold), ["doc", "hub"], "left_semi").select("bucket").distinct()
    again = meetings.join(unlike, "bucket", "left_semi").select("doc").distinct()
    longer = cut_lineage(_signatures(texts.join(again, "doc", "left_semi"), rarity, *LONG_BANDS))
    meetings = _meetings(longer)
    found = found.union(_compared(meetings, texts, rarity))
    alike = F.col("similarity") >= threshold
    classes = component_ids(found.where(alike), "doc", "hub").withColumnRenamed("node", "doc")
    # Documents that are both unlike every hub they met may still be alike.
    joined = (component_ids(_across_classes(meetings, longer, texts, classes, rarity, threshold))
              .select(F.col("node").alias("class_id"), F.col("component").alias("joined_id")))
    texts = (distinct.select("d1", "d2", "doc").join(classes, "doc", "left")
             .select("d1", "d2", F.coalesce("component", "doc").alias("class_id")).join(joined, "class_id", "left")
             .select("d1", "d2", F.coalesce("joined_id", "class_id").alias("class_id")))
    grouped = (signed.select("doc", F.when(F.size("bands") > 0, F.col("d1")).alias("d1"), "d2")
               .join(texts, ["d1", "d2"], "left")
               .groupBy("doc").agg(F.min("class_id").alias("class_id")))
    return grouped.select(F.col("doc").alias(key), F.coalesce("class_id", "doc").alias("class_id"),
                          F.coalesce(F.col("class_id") == F.col("doc"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each class, with the columns of ``docs``; rows
    without a key stay."""
    dropped = near_duplicates(docs, key, text).where("not kept").select(F.col(key).alias("__key"))
    return docs.join(dropped, docs[key] == dropped["__key"], "left_anti")
