"""Pack documents into training sequences with little padding.

Every document is cut into full windows and a rest, which is halved again and
again: pieces of many sizes fill sequences evenly.  These pieces are dealt to
groups that fit a task, and each group is balanced over as few sequences as
can hold it by multiway differencing (Karmarkar and Karp): the two partial
partitions with the largest imbalance are merged so that the fullest sequences
of one meet the emptiest of the other, until one partition remains.  If its
fullest sequence does not fit, the group gets one more sequence.

Only the sizes of pieces are dealt out, never their tokens.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.llm.words import text_blocks
from adpulse.llm.wordends import WordEndBpe

WINDOW = 4096
#: Tokens that are balanced together, and how many of them are joined into
#: one item at least.
GROUP_TOKENS, ITEM_TOKENS = 1 << 20, 64


def _piece_sizes(tokens: int, window: int, smallest: int) -> list[int]:
    """Full windows, then half of what is left as long as that is more than ``smallest``."""
    sizes = [window] * (tokens // window)
    rest = tokens % window
    while rest > smallest:
        sizes.append(rest - rest // 2)
        rest //= 2
    return sizes + [rest] * (rest > 0)


def cut_documents(docs: DataFrame, bpe: WordEndBpe, end_id: int, window: int = WINDOW, smallest: int = 256,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each document, with ``end_id`` after it, and cut it into pieces
    of ``window`` tokens and smaller ones: ``(key, start, length, doc_tokens,
    token_ids)``, the ids as little-endian unsigned 32-bit integers.  A rest of
    at most ``smallest`` tokens stays whole.

    Null counts as an empty text, whose one piece is ``end_id``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def cut(batches):
        for batch in batches:
            # A few megabytes of text at a time.
            for block in text_blocks(batch.column(1), 4 << 20):
                first, after = block.rows
                ids, ends = shared.value.encode(batch.column(1)[first:after])
                ids = np.insert(ids.astype("<u4"), ends[1:], end_id)
                tokens = np.diff(ends) + 1
                sizes = [_piece_sizes(n, window, smallest) for n in tokens.tolist()]
                counts = np.array([len(own) for own in sizes])
                length = np.array([size for own in sizes for size in own])
                start = np.cumsum(length) - length
                begin = np.repeat(np.cumsum(tokens) - tokens, counts)
                pieces = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(length), [None, pa.py_buffer(4 * np.append(start, len(ids))), pa.py_buffer(ids)])
                owner = pa.array(np.repeat(np.arange(first, after), counts))
                yield pa.record_batch([batch.column(0).take(owner), pa.array(start - begin), pa.array(length),
                                       pa.array(np.repeat(tokens, counts)), pieces.cast(pa.binary())], names)

    rows = docs.select(F.col(key), F.col(text).cast("string"))
    schema = T.StructType([rows.schema[0], *T.DataType.fromDDL(
        "start long, length long, doc_tokens long, token_ids binary").fields])
    names = schema.names
    return rows.mapInArrow(cut, schema)


def balance(sizes: np.ndarray, bins: int) -> np.ndarray:
    """Deal ``sizes`` to ``bins`` with nearly equal sums; the bin of each."""
    # Items point to one they were put together with; -1 marks an empty bin.
    leader = np.arange(len(sizes))
    alone = np.full(bins, -1)
    queue = [(-int(s), i, None, None) for i, s in enumerate(sizes)]
    heapq.heapify(queue)

    def opened(entry):
        _, item, sums, heads = entry
        if sums is None:
            sums, heads = np.zeros(bins, np.int64), alone.copy()
            sums[0], heads[0] = sizes[item], item
        return sums, heads

    tie = len(sizes)
    while len(queue) > 1:
        (high, high_heads), (low, low_heads) = opened(heapq.heappop(queue)), opened(heapq.heappop(queue))
        sums, low_heads = high + low[::-1], low_heads[::-1]
        both = (high_heads >= 0) & (low_heads >= 0)
        leader[low_heads[both]] = high_heads[both]
        heads = np.where(high_heads >= 0, high_heads, low_heads)
        order = np.argsort(-sums, kind="stable")
        sums, heads = sums[order], heads[order]
        heapq.heappush(queue, (-int(sums[0] - sums[-1]), tie, sums - sums[-1], heads))
        tie += 1
    while not np.array_equal(leader, leader[leader]):
        leader = leader[leader]
    bin_of = np.zeros(len(sizes), np.int64)
    if queue:
        heads = opened(queue[0])[1]
        bin_of[heads[heads >= 0]] = np.flatnonzero(heads >= 0)
    return bin_of[leader]


def pack_group(sizes: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece of one group."""
    # Short pieces are joined first: they would only cost time one by one.
    order = np.argsort(sizes, kind="stable")
    short = min(ITEM_TOKENS, window // 32)
    small = sizes[order] < short
    bundle = np.where(small, (np.cumsum(sizes[order]) - sizes[order]) // max(short, 1), 0)
    item = np.cumsum(np.append(True, (bundle[1:] != bundle[:-1]) | ~small[1:])) - 1
    items = np.bincount(item, sizes[order]).astype(np.int64)
    bins = max(1, math.ceil(sizes.sum() / window))
    while True:
        dealt = balance(items, bins)
        if np.bincount(dealt, items).max() <= window:
            break
        bins += 1
    sequence = np.empty(len(sizes), np.int64)
    sequence[order] = dealt[item]
    order = np.argsort(sequence, kind="stable")
    before = np.cumsum(sizes[order]) - sizes[order]
    first = np.searchsorted(sequence[order], np.arange(bins))
    offset = np.empty(len(sizes), np.int64)
    offset[order] = before - before[np.minimum(first, len(sizes) - 1)][sequence[order]]
    return sequence, offset


def pack_pieces(pieces: DataFrame, window: int = WINDOW, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``window`` tokens.

    ``pieces`` has ``start`` and ``length``, and each key and start once; save
    it before if it is costly to make, as it is read several times.  Other
    columns come along; two of these names are replaced.  Pieces without
    tokens get no sequence.
    """
    kept = [c for c in pieces.columns if c.lower() not in {"sequence_id", "offset"}]
    rests = pieces.where((F.col("length") > 0) & (F.col("length") < window))
    total = rests.agg(F.sum("length")).first()[0] or 0
    groups = math.ceil(total / GROUP_TOKENS) or 1
    group = F.pmod(F.xxhash64(F.lit(5), F.col(key), F.col("start")), F.lit(groups))

    def deal(table: pa.Table) -> pa.Table:
        table = table.sort_by([("order", "ascending"), ("start", "ascending")])
        sequence, offset = pack_group(table["length"].to_numpy(), window)
        return table.select(kept).append_column("sequence_id", pa.array((table["grp"].to_numpy() << 20) + sequence)) \
            .append_column("offset", pa.array(offset))

    schema = pieces.select(*kept, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    dealt = (rests.select(*kept, group.alias("grp"), F.xxhash64(F.col(key), F.col("start")).alias("order"))
             .groupBy("grp").applyInArrow(deal, schema))
    # Full windows stand alone, numbered after the groups' sequences.
    full = pieces.where(F.col("length") == window).select(
        *kept, (F.lit(groups << 20) + F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return dealt.unionByName(full)
