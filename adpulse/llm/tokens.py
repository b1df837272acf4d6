"""Byte-level BPE encoding through a table of distinct words.

A byte-level BPE never merges across the words its pattern splits a text
into, so a word's ids are the same wherever it stands.  The corpus is split
once to count its words; the most frequent are encoded once each, as a table
small enough to broadcast, and their ids are joined back at every position.
Words outside the table are so rare that shuffling each occurrence would cost
more than encoding them where they stand, once per batch.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SPACE, LETTER, NUMBER, OTHER = range(4)
#: Characters of unassigned planes are neither letters nor numbers nor spaces.
_ASSIGNED = [*range(0xD800), *range(0xE000, 0x32400), *range(0xE0000, 0xE0200)]


class Bpe:
    """A byte-level BPE vocabulary as its JSON file describes it."""

    def __init__(self, spec: str):
        settings = json.loads(spec)
        before = settings["pre_tokenizer"] or {}
        if settings["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or settings["normalizer"] \
                or before.get("add_prefix_space") or not before.get("use_regex", True):
            raise ValueError("a byte-level BPE without normaliser and added prefix space is needed")
        tokenizer = Tokenizer.from_str(spec)
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.find_special = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        # Bytes that Latin-1 prints are written as themselves, the others as
        # the characters from U+0100 on, in order.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        written = {chr(b): b for b in plain}
        written |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        self.pieces = [t.encode() if t in self.special else bytes(written[c] for c in t) for t in tokens]
        ranks = {p: i for i, p in enumerate(self.pieces) if p and tokens[i] not in self.special}
        self.encoder = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.classes = _character_classes(tokenizer)

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word of a split text."""
        return [self.special[word]] if word in self.special else self.encoder.encode_ordinary(word)


def _character_classes(tokenizer: Tokenizer) -> np.ndarray:
    """Ask the pre-tokenizer which run each character continues."""
    classes = np.full(0x110000, OTHER, np.uint8)
    # A few at a time: the pre-tokenizer returns an object for every word.
    for at in range(0, len(_ASSIGNED), 4096):
        asked = _ASSIGNED[at:at + 4096]
        text = "".join(f"a{chr(c)}\n1{chr(c)}\n" for c in asked)
        ends = {end for _, (_, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)}
        for i, c in enumerate(asked):
            if 6 * i + 1 not in ends:
                classes[c] = LETTER
            elif 6 * i + 4 not in ends:
                classes[c] = NUMBER
            elif chr(c).isspace() and not 0x1C <= c <= 0x1F:
                classes[c] = SPACE
    return classes


@cache
def load_bpe(path: str | None = None) -> Bpe:
    """Read a tokenizer's JSON file; by default ``byte_bpe_50k.json`` in the
    folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return Bpe(file.read())


def split_texts(texts: list[str], bpe: Bpe) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of some texts, the number of each word in order, and
    where each text begins in these numbers.

    A word is a run of letters, of numbers or of other characters with the
    one blank before it, a contraction, or the white space left between.
    """
    whole = "".join(texts)
    points = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(points)
    cuts = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    kind = bpe.classes.take(points, mode="clip")
    fence = np.zeros(n + 1, bool)  # no word reaches over these
    fence[cuts] = True
    marks = []
    if any(s in whole for s in bpe.special):
        marks = [(at + m.start(), at + m.end()) for at, t in zip(cuts.tolist(), texts) for m in bpe.find_special.finditer(t)]
        fence[[edge for mark in marks for edge in mark]] = True
    begins = fence.copy()
    begins[1:n] |= kind[1:] != kind[:-1]
    # The last white space before a word stands alone, or joins it if a blank.
    blank = kind == SPACE
    before_word = np.flatnonzero(blank[:-1] & ~blank[1:] & ~fence[1:n])
    begins[before_word] = True
    begins[before_word[points[before_word] == 32] + 1] = False
    quotes = np.flatnonzero((points[:-1] == 39) & begins[:n - 1] & (kind[1:] == LETTER) & ~fence[1:n]) if n else []
    for at in quotes:
        for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
            after = at + 1 + len(ending)
            if whole.startswith(ending, at + 1) and not fence[at + 1:after].any():
                begins[at + 1] = False
                begins[after] |= after < n and kind[after] == LETTER
                break
    for a, b in marks:
        begins[a + 1:b] = False
    edges = np.flatnonzero(begins)
    # The words stand side by side in the text's bytes; equal ones get one number.
    place = np.zeros(n + 1, np.int64)
    np.cumsum(1 + (points >= 0x80).astype(np.uint8) + (points >= 0x800) + (points >= 0x10000), out=place[1:])
    words = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(place[edges]), pa.py_buffer(whole.encode())).dictionary_encode()
    return words.dictionary.to_pylist(), words.indices.to_numpy(), np.searchsorted(edges[:-1], cuts)


def _parts(column: pa.Array, characters: int = 100_000) -> Iterator[list[str]]:
    """Texts in lists of about so many characters; null becomes empty."""
    part, size = [], 0
    for value in column:
        part.append(value.as_py() or "")
        size += len(part[-1])
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part


def word_table(docs: DataFrame, bpe: Bpe, text: str = "text", size: int = 1 << 17) -> dict[str, list[int]]:
    """Ids of the corpus's ``size`` most frequent words, each encoded once.

    Words are counted over all texts; a task sends its counts on whenever it
    holds 200,000 different ones.
    """

    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def send(seen):
        return pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    def count(batches):
        seen: dict[str, int] = {}
        for batch in batches:
            for part in _parts(batch.column(0)):
                words, number, _ = split_texts(part, shared.value)
                for word, n in zip(words, np.bincount(number).tolist()):
                    seen[word] = seen.get(word, 0) + n
                if len(seen) > 200_000:
                    yield send(seen)
                    seen = {}
        yield send(seen)

    def encode(batches):
        for batch in batches:
            ids = [shared.value.encode_word(w) for w in batch.column(0).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["word", "ids"])

    top = (docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
           .groupBy("word").agg(F.sum("n").alias("n")).where("n > 1 and length(word) <= 64")
           .orderBy(F.desc("n"), "word").limit(size).select("word"))
    found = top.mapInArrow(encode, "word string, ids array<int>").toArrow()
    return dict(zip(found["word"].to_pylist(), found["ids"].to_pylist()))


def encode_texts(docs: DataFrame, bpe: Bpe, text: str = "text", table_size: int = 1 << 17) -> DataFrame:
    """Add ``token_ids`` (little-endian unsigned 32-bit integers) to every row.

    The ids are those that the tokenizer gives the whole text without adding
    special tokens; special tokens written in a text count as such.  Null
    counts as empty.  A column of that name is replaced.
    """
    table = docs.sparkSession.sparkContext.broadcast((bpe, word_table(docs, bpe, text, table_size)))

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        bpe, known = table.value
        out = []
        for part in _parts(texts):
            words, number, first = split_texts(part, bpe)
            ids = [known.get(w) or bpe.encode_word(w) for w in words]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for own in ids for i in own), "<u4", sizes.sum())
            # Join the ids back by position: each word's stretch of ``flat``.
            each = sizes[number]
            ends = np.concatenate([[0], np.cumsum(each)])
            joined = flat[np.repeat((np.cumsum(sizes) - sizes)[number] - ends[:-1], each) + np.arange(ends[-1])]
            out += [joined[a:b].tobytes() for a, b in zip(ends[first[:-1]], ends[first[1:]])]
        return pa.array(out, pa.binary())

    return docs.withColumn("token_ids", encode(F.col(text).cast("string")))


def decode_ids(docs: DataFrame, bpe: Bpe, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of the ids in column ``ids``, to every row.

    Each id is joined to its piece of the vocabulary; bytes that form no
    character become U+FFFD.  Null ids decode to an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe.pieces)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        pieces = shared.value
        return pa.array([b"".join([pieces[i] for i in np.frombuffer(v.as_py(), "<u4").tolist()])
                         .decode("utf-8", "replace") for v in column], pa.string())

    # The coalesce keeps Spark from running the encoder again inside this step.
    return docs.withColumn("decoded", decode(F.coalesce(F.col(ids), F.lit(bytearray()))))
