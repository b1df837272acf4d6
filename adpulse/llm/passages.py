"""Passages that documents share, found with compact windows.

The runs of words of a text have hashes, and these a Cartesian tree: its root
is the smallest hash, and so on to either side.  Every node stands for a
compact window, the widest stretch in which it is the smallest; all stretches
inside that hold the node share its hash as their signature.  Two passages
that are alike have a stretch of words in common, so long that some window's
signature stands for it in both documents.  Documents that share a signature
are compared exactly.
"""

from __future__ import annotations

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.bloom import SLOT_BITS, among, collect_slots, holds
from adpulse.llm.components import component_ids
from adpulse.llm.words import SHINGLE, find_words, shingles, text_blocks
from adpulse.session import cut_lineage

#: Documents of a signature that are compared at once.
BLOCK = 1024


def compact_windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Windows of at least ``width`` shingles: (node, begin, end), end excluded.

    ``first[i]:first[i + 1]`` are text i's shingles.  A node has so wide a
    window only if it is the smallest of some stretch of ``width``, and so are
    the nodes that bound it; the tree is built over these alone.
    """
    n, none = len(hashes), np.empty(0, np.int64)
    if n < width:
        return none, none, none
    # Hash and place in one number, so that a minimum tells its place.
    bits = np.uint64(max(int(n).bit_length(), 1))
    least = (hashes >> bits << bits) | np.arange(n, dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    ends = np.repeat(first[1:], np.diff(first))[:len(least)]
    whole = np.arange(len(least)) + width <= ends
    nodes = np.unique(least[whole] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    if not len(nodes):
        return none, none, none
    text = np.searchsorted(first, nodes, "right") - 1
    begin, end = first[text].copy(), first[text + 1].copy()
    value, place, own = hashes[nodes].tolist(), nodes.tolist(), text.tolist()
    spine: list[int] = []  # the tree's right edge
    for i, v in enumerate(value):
        if spine and own[spine[-1]] != own[i]:
            spine.clear()
        while spine and value[spine[-1]] > v:
            end[spine.pop()] = place[i]
        if spine:
            begin[i] = place[spine[-1]] + 1
        spine.append(i)
    wide = end - begin >= width
    return nodes[wide], begin[wide], end[wide]


def common_run(width: int, threshold: float) -> int:
    """How many shingles in a row two passages of at least ``width`` shingles
    and this similarity have in common, at least.

    Wherever they part, each side has ``SHINGLE - 1`` shingles or more that
    the other lacks, and the threshold allows few of these.  (A passage that
    says the same four words in several places may be put together otherwise.)
    """
    common = int(np.ceil(2 * width * threshold / (1 + threshold) - 1e-9))
    each = 2 * (SHINGLE - 1) * threshold / max(1 - threshold, 1e-9)
    return max(1, min(int(np.ceil(max(common, each * parted) / (parted + 1) - 1e-9)) for parted in range(width)))


def _signed(texts: pa.Array, run: int, width: int):
    """Per block of texts: (row, shingle hashes, where the row's begin and end,
    signature, place) of the compact windows that hold ``run`` shingles.

    One word over and over signs a window only where there is nothing else.
    Passages that have only such windows in common are that word alone, so
    they count where it fills ``width`` shingles.
    """
    length = max(run // 2, 1)
    for block in text_blocks(texts):
        words = find_words(block)
        runs, single = shingles(words, length + SHINGLE - 1), shingles(words)
        if not len(runs.hashes):
            continue
        new = np.append(True, np.diff(words.hashes) != 0)
        changes = np.cumsum(new)
        alone = changes[runs.end - 1] == changes[runs.begin]
        signs = runs.hashes >> np.uint64(1) | alone.astype(np.uint64) << np.uint64(63)
        node = compact_windows(signs, runs.first, run - length + 1)[0]
        new[words.first[:-1][np.diff(words.first) > 0]] = True
        begins = np.flatnonzero(new)
        repeats = np.diff(np.append(begins, len(new)))[np.searchsorted(begins, runs.begin[node], "right") - 1]
        node = node[~alone[node] | (repeats >= width + SHINGLE - 1)]
        text, value = np.searchsorted(runs.first, node, "right") - 1, signs[node]
        # Where signatures repeat without end, the first and the last will do.
        same = (np.diff(text) == 0) & (np.diff(value) == 0)
        ends = ~(np.append(False, same) & np.append(same, False))[:len(node)]
        node, text, value = node[ends], text[ends], value[ends]
        yield (block.rows[0] + text, single.hashes, single.first[text], single.first[text + 1], value.view(np.int64),
               (node - runs.first[text]).astype(np.int32))


def _windows(docs: DataFrame, run: int, width: int, values: DataFrame | None = None, reach: int | None = None) -> DataFrame:
    """(value, doc, at) of every compact window: its signature and place.

    With ``values``, of those whose signature is among them, and of few
    others.  With ``reach``, also ``near``: 16 bits of each shingle up to so
    far away, 0 outside the text.
    """
    bits = None
    if values is not None:
        slots = values.select(F.col("value").bitwiseAND(F.lit((1 << SLOT_BITS) - 1)).alias("slot"))
        bits = docs.sparkSession.sparkContext.broadcast(collect_slots(slots))
    names = ["value", "doc", "at"] + ["near"] * (reach is not None)

    def find(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, hashes, first, last, value, at in _signed(batch.column(1), run, width):
                asked = np.arange(len(value)) if bits is None else np.flatnonzero(holds(bits.value, value & ((1 << SLOT_BITS) - 1)))
                for part in np.split(asked, range(4096, len(asked), 4096)) if reach is not None else [asked]:
                    columns = [pa.array(value[part]), pa.array(ids[row[part]]), pa.array(at[part])]
                    if reach is not None:
                        places = (first + at)[part, None] + np.arange(-reach, reach + 1)
                        inside = (places >= first[part, None]) & (places < last[part, None])
                        near = np.where(inside, np.maximum(hashes.take(places, mode="clip").astype(np.uint16), 1), 0).astype(np.uint16)
                        offsets = np.arange(len(part) + 1, dtype=np.int32) * (2 * places.shape[1])
                        columns.append(pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(near.tobytes())]))
                    yield pa.record_batch(columns, names)

    return docs.mapInArrow(find, "value long, doc long, at int" + ", near binary" * (reach is not None))


def _stretches(held: np.ndarray, width: int, share: float) -> list[tuple[int, int]]:
    """Where ``share`` of every ``width`` shingles are held, cut to held ends."""
    total = np.concatenate([[0], np.cumsum(held)])
    dense = np.flatnonzero(total[width:] - total[:-width] >= share * width)
    if not len(dense):
        return []
    breaks = np.flatnonzero(np.diff(dense) > width)
    inside = np.flatnonzero(held)
    out = []
    for a, b in zip(dense[np.concatenate([[0], breaks + 1])], dense[np.append(breaks, len(dense) - 1)] + width):
        own = inside[np.searchsorted(inside, a):np.searchsorted(inside, b)]
        out.append((int(own[0]), int(own[-1]) + 1))
    return out


def _held(own: np.ndarray, other: np.ndarray, size: int) -> np.ndarray:
    """Which of ``own`` are in ``other``; both are numbers below ``size``."""
    known = np.zeros(size, bool)
    known[other] = True
    return known[own]


def _similarity(own: np.ndarray, other: np.ndarray, size: int) -> float:
    """Jaccard similarity of the sets of shingles."""
    sets = np.zeros((2, size), bool)
    sets[0, own] = sets[1, other] = True
    return np.count_nonzero(sets[0] & sets[1]) / np.count_nonzero(sets[0] | sets[1])


def _richest(values: np.ndarray, held: np.ndarray, share: float, size: int) -> tuple[int, int]:
    """The longest stretch of whose distinct shingles ``share`` are held."""
    here, first = np.arange(len(values)), np.empty(size, np.int64)
    first[values[::-1]] = here[::-1]
    gain = np.where(first[values] == here, held - share, 0)
    total = np.concatenate([[0], np.cumsum(gain)])
    highest = np.maximum.accumulate(total[::-1])  # from each place on, last place first
    last = len(values) - np.searchsorted(highest, total)
    begin = int(np.argmax(last - np.arange(len(total))))
    return begin, int(last[begin])


def _aligned(here: np.ndarray, there: np.ndarray, region: tuple[int, int], width: int, threshold: float):
    """Passages of a region of ``here`` and their places in ``there``.

    Either side is cut down to what the other holds until both stay as they
    are.  So passages that stand together on one side only come apart.
    """
    # Two sets this full of each other's shingles have the similarity asked for.
    full = 2 * threshold / (1 + threshold)
    # Numbers from 0 on in place of hashes, so that sets are plain tables.
    numbers = np.unique(np.concatenate([here, there]), return_inverse=True)[1]
    here, there, size = numbers[:len(here)], numbers[len(here):], int(numbers.max(initial=0)) + 1
    open_pairs = [(*region, 0, len(there))]
    while open_pairs:
        a, b, c, d = open_pairs.pop()
        own, other = here[a:b], there[c:d]
        for i, j in _stretches(_held(own, other, size), width, threshold):
            for k, m in _stretches(_held(other, own[i:j], size), width, threshold):
                if (j - i, m - k) != (b - a, d - c):
                    open_pairs.append((a + i, a + j, c + k, c + m))
                    continue
                similarity = _similarity(own, other, size)
                if similarity >= threshold:
                    yield a, b, c, d, similarity
                    continue
                # Worse text beside a passage: part them.
                i, j = _richest(own, _held(own, other, size), full, size)
                if j - i < b - a:
                    open_pairs += [(a + x, a + y, c, d) for x, y in ((0, i), (i, j), (j, b - a)) if y - x >= width]
                else:
                    k, m = _richest(other, _held(other, own, size), full, size)
                    if m - k < d - c:
                        open_pairs += [(a, b, c + x, c + y) for x, y in ((0, k), (k, m), (m, d - c)) if y - x >= width]


def _largest(found: list[tuple], size: int, width: int, threshold: float):
    """Of passages at about the same place in a text of ``size`` shingles, the
    one with most in the other text."""
    told = np.zeros(size, bool)
    for passage in sorted(found, key=lambda p: (p[0] - p[1], -p[4], p[2])):
        a, b = passage[:2]
        if np.count_nonzero(~told[a:b]) > (1 - threshold) * width:
            told[a:b] = True
            yield passage


def _shared(here: np.ndarray, there: np.ndarray, regions: list[tuple[int, int]], width: int, threshold: float):
    """Passages of ``here`` that ``there`` holds as well: their places in both
    and the Jaccard similarity of their shingles."""
    found = [p for begin, end in regions for p in _aligned(here, there, (begin, min(end, len(here))), width, threshold)]
    return _largest(found, len(here), width, threshold)


def _partners(own: np.ndarray | None, doc: np.ndarray, part: np.ndarray, near: np.ndarray, width: int,
              threshold: float) -> list[tuple[int, int]]:
    """Pairs of documents that hold a passage around the same words and join
    all classes (``part``) that have such a pair; from different blocks if
    ``own`` names the blocks."""
    held = near > 0
    counts = np.zeros((len(doc), 2048), np.float32)
    np.add.at(counts, (np.nonzero(held)[0], near[held] % 2048), 1)
    # How many shingles of each one the others hold, or a few more.
    common = counts @ (counts > 0).T.astype(np.float32)
    close = (np.minimum(common, common.T) >= threshold * width) & (doc[:, None] != doc) & (part[:, None] != part)
    if own is not None:
        close &= own[:, None] != own
    part, out, sets, slots = part.copy(), [], counts > 0, near % 2048

    def dense(known: np.ndarray) -> np.ndarray:
        total = np.cumsum(np.pad(known, ((0, 0), (1, 0))), axis=1)
        return (total[:, width:] - total[:, :-width]).max(axis=1) >= threshold * width

    # Of two sets this similar, the smaller one is as full of the other's as this.
    full = 2 * threshold / (1 + threshold)

    def rich(known: np.ndarray, again: np.ndarray) -> np.ndarray:
        """Where some passage may be so full; a shingle said again does not count against it."""
        total = np.cumsum(np.pad(np.where(known, 1 - full, np.where(again, 0, -full)), ((0, 0), (1, 0))), axis=1)
        return (total[:, width:] - np.minimum.accumulate(total[:, :-width], axis=1)).max(axis=1) > -1e-9

    order = np.argsort(near, axis=1, kind="stable")
    ranked = np.take_along_axis(near, order, axis=1)
    repeats = np.zeros(near.shape, bool)
    np.put_along_axis(repeats, order[:, 1:], ranked[:, 1:] == ranked[:, :-1], axis=1)

    for i in np.flatnonzero(close.any(axis=1)):
        here, others = near[i][held[i]], np.flatnonzero(close[i] & (part != part[i]))
        others = others[dense(sets[np.ix_(others, slots[i])] & held[i])]
        others = others[dense(sets[i][slots[others]] & held[others])]
        for some in np.split(others, range(256, len(others), 256)):
            same = (near[i][:, None] == near[some][:, None, :]) & held[some][:, None, :]
            for j in some[rich(same.any(axis=2), repeats[i]) | rich(same.any(axis=1), repeats[some])]:
                if part[i] != part[j] and next(_shared(here, near[j][held[j]], [(0, len(here))], width, threshold), None):
                    part[part == part[j]] = part[i]
                    out.append((int(doc[i]), int(doc[j])))
    return out


def _pairs_in_blocks(members: DataFrame, across: bool, width: int, threshold: float) -> DataFrame:
    """(doc, match) that join the classes of each signature's ``members``.

    These are compared in blocks, which emit such pairs only: each block with
    itself or, ``across``, with all others.
    """
    sizes = members.groupBy("value").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = members.join(sizes, "value").withColumn("own", F.pmod(F.xxhash64("doc"), "blocks"))
    if across:
        placed = (placed.where("blocks > 1").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                  .where("own <> other"))
    else:
        placed = placed.withColumn("other", F.col("own"))
    # Few bytes are much work here, so partitions are not put together by size.
    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (placed.select("value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "doc", "part", "near")
              .repartition(partitions, "value", "low", "high").sortWithinPartitions("value", "low", "high", "doc"))

    def compare(batches):
        rest = None  # the last group may go on in the next batch
        for batch in chain(batches, [None]):
            table = rest if batch is None else pa.Table.from_batches([*(rest.to_batches() if rest else []), batch])
            if not table:
                continue
            value, low, high, own, doc, part = (table[c].to_numpy() for c in ("value", "low", "high", "own", "doc", "part"))
            new = (np.diff(value) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)
            edges = [0, *(np.flatnonzero(new) + 1).tolist(), len(doc)]
            if batch is not None:
                edges.pop()
                rest = table.slice(edges[-1])
            pairs = []
            for a, b in pairwise(edges):
                if b - a > 1:
                    near = np.frombuffer(b"".join(table["near"].slice(a, b - a).to_pylist()), np.uint16).reshape(b - a, -1)
                    pairs += _partners(own[a:b] if across else None, doc[a:b], part[a:b], near, width, threshold)
            docs, matches = np.array(pairs, np.int64).reshape(-1, 2).T
            yield pa.record_batch([pa.array(docs), pa.array(matches)], ["doc", "match"])

    return placed.mapInArrow(compare, "doc long, match long")


def _unordered(pairs: DataFrame) -> DataFrame:
    """Each pair once, the smaller document first."""
    return pairs.select(F.least("doc", "match").alias("doc"), F.greatest("doc", "match").alias("match")).distinct()


def _compared(pairs: DataFrame, docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """The passages that ``doc`` and ``match`` share, for all ``pairs``: a row
    for each one of either document."""
    names = ["doc", "begin_word", "end_word", "match", "match_begin", "match_end", "similarity"]

    def verify(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows, sides = batch.slice(at, 200), []
                for column in ("text", "match_text"):
                    own = []
                    for block in text_blocks(rows.column(column)):
                        runs = shingles(find_words(block))
                        own += np.split(runs.hashes, runs.first[1:-1])
                    sides.append(own)
                found = []
                for doc, match, here, there in zip(rows.column("doc").to_pylist(), rows.column("match").to_pylist(), *sides):
                    both = list(_aligned(here, there, (0, len(here)), width, threshold))
                    back = [(c, d, a, b, s) for a, b, c, d, s in both]
                    for own, other, size, places in ((doc, match, len(here), both), (match, doc, len(there), back)):
                        found += [(own, a, b + SHINGLE - 1, other, c, d + SHINGLE - 1, s)
                                  for a, b, c, d, s in _largest(places, size, width, threshold)]
                columns = list(zip(*found)) or [()] * len(names)
                yield pa.record_batch([pa.array(c, pa.float64() if n == "similarity" else pa.int64())
                                       for n, c in zip(names, columns)], names)

    # Only the texts of documents in question are shuffled.
    asked = pairs.select(F.explode(F.array("doc", "match")).alias("doc")).distinct()
    texts = docs.where(among(F.col("doc"), asked))
    return cut_lineage(pairs.join(texts, "doc").join(texts.select(F.col("doc").alias("match"), F.col("text").alias("match_text")), "match")
                       .select("doc", "match", "text", "match_text").repartition("doc", "match")
                       .mapInArrow(verify, ", ".join(f"{n} {'double' if n == 'similarity' else 'long'}" for n in names)))


def _classes(found: DataFrame) -> DataFrame:
    """(doc, begin, end, class_id, class_begin) of every passage in ``found``.
    Passages of one document that overlap are of one class."""
    places = found.select("doc", F.col("begin_word").alias("begin"), F.col("end_word").alias("end"))
    places = places.union(found.select("match", "match_begin", "match_end")).distinct()
    order = Window.partitionBy("doc").orderBy("begin", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(before - F.col("begin") < SHINGLE, F.lit(True))
    places = (places.withColumn("first", F.when(apart, F.col("begin"))).withColumn("first", F.max("first").over(order))
              .withColumn("node", F.xxhash64("doc", "first")))
    places = cut_lineage(places)
    sides = [places.select(F.col("doc").alias(d), F.col("begin").alias(b), F.col("end").alias(e), F.col("node").alias(n))
             for d, b, e, n in (("doc", "begin_word", "end_word", "a"), ("match", "match_begin", "match_end", "b"))]
    links = found.join(sides[0], ["doc", "begin_word", "end_word"]).join(sides[1], ["match", "match_begin", "match_end"])
    placed = places.join(component_ids(links), "node")
    names = placed.groupBy("component").agg(F.min(F.struct("doc", "first")).alias("name"))
    return cut_lineage(placed.join(names, "component").select(
        "doc", "begin", "end", F.col("name.doc").alias("class_id"), F.col("name.first").alias("class_begin")))


def shared_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50, threshold: float = 0.8) -> DataFrame:
    """The passages that documents share: ``key``, ``begin_word``,
    ``end_word``, ``match_id``, ``match_begin``, ``match_end`` (places among
    the lower-cased words, end excluded), ``similarity``, ``class_id`` and
    ``class_begin``.

    A passage has at least ``min_words`` words, and its five-word shingles
    have a Jaccard similarity of ``threshold`` or more with the match's.  Two
    passages that are so alike are linked; a class is everything that links
    and overlaps reach, named after the document and place of its first
    passage.  All linked passages are in one class, but not every link has a
    row: n documents with the same passage make about 4 n rows, not n * n.

    Of the documents that share a signature each is compared with the first
    and the last by key.  Those that share one but no class are then compared
    with each other.  Null and shorter texts share nothing; rows without a key
    are left out, and repeats within one document do not count.
    """
    width = min_words - SHINGLE + 1
    run = common_run(width, threshold)
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.lower(F.col(text).cast("string")).alias("text")).where("doc is not null")
    ends = cut_lineage(_windows(docs, run, width).groupBy("value").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high"))
    windows = cut_lineage(_windows(docs, run, width, ends).join(ends, "value"))
    pairs = cut_lineage(_unordered(windows.select("doc", F.explode(F.array("low", "high")).alias("match")).where("doc <> match")))
    found = _compared(pairs, docs, width, threshold)
    classes = _classes(found)
    # The first and the last document have been compared with all others.
    between = windows.where("doc <> low and doc <> high")
    for across in (False, True):
        inside = (between["doc"] == classes["doc"]) & (between["at"] >= classes["begin"]) & (between["at"] <= classes["end"] - SHINGLE)
        # A document that shares nothing here is a class of its own.
        part = F.coalesce(F.when(classes["doc"].isNotNull(), F.xxhash64("class_id", "class_begin")), F.xxhash64(between["doc"]))
        parts = between.join(classes, inside, "left").groupBy("value", between["doc"], "at").agg(F.min(part).alias("part"))
        mixed = parts.groupBy("value").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b").select("value")
        parts = cut_lineage(parts.join(mixed, "value", "left_semi"))
        asked = docs.where(among(F.col("doc"), parts.select("doc").distinct()))
        members = _windows(asked, run, width, parts.select("value").distinct(), int(np.ceil(width / threshold))).join(parts, ["value", "doc", "at"])
        # Of those with the same words around, two documents stand for all.
        members = cut_lineage(members.groupBy("value", "part", "near").agg(F.array_distinct(F.array(F.min("doc"), F.max("doc"))).alias("docs"))
                              .select("value", "part", "near", F.explode("docs").alias("doc")))
        more = cut_lineage(_unordered(_pairs_in_blocks(members, across, width, threshold)).join(pairs, ["doc", "match"], "left_anti"))
        if not more.isEmpty():
            pairs, found = pairs.union(more), found.union(_compared(more, docs, width, threshold))
            classes = _classes(found)
        # Only signatures of several blocks have anything left to compare.
        wide = cut_lineage(members.groupBy("value").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK).select("value"))
        if wide.isEmpty():
            break
        between = between.join(wide, "value", "left_semi")
    return (found.join(classes.withColumnsRenamed({"begin": "begin_word", "end": "end_word"}), ["doc", "begin_word", "end_word"])
            .select(F.col("doc").alias(key), "begin_word", "end_word", F.col("match").alias("match_id"), "match_begin", "match_end",
                    "similarity", "class_id", "class_begin"))
