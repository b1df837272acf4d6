"""Token ids of a case-blind BPE that marks where words end.

Such a tokenizer drops white space, so a text's ids are those of its parts
between blanks, one after the other.  Each different part of a batch is encoded once.
Parts of plain Latin letters, digits and symbols are split by one expression
and merged in one call; the tokenizer itself encodes all others.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

#: The split pattern of the tokenizer's file.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same for lower-case text of ASCII and Latin-1 letters.
_PLAIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")
_NOT_PLAIN = r"[^!-~À-ÖØ-öø-ÿ]|<\|"
_END, _NEXT = "\0", "\n"


class WordEndBpe:
    """A vocabulary as its JSON file describes it."""

    def __init__(self, spec: str):
        settings = json.loads(spec)
        model = settings["model"]
        steps = [n["type"] for n in (settings["normalizer"] or {}).get("normalizers", [])]
        before = (settings["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if model["type"] != "BPE" or model["end_of_word_suffix"] != "</w>" or steps != ["NFC", "Replace", "Lowercase"] \
                or before[0].get("pattern") != {"Regex": SPLIT}:
            raise ValueError("a lower-casing BPE with word ends and the usual split pattern is needed")
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Bytes that Latin-1 prints are written as themselves, the others as
        # the characters from U+0100 on, in order.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        written = {chr(b): b for b in plain}
        written |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        special = {t["content"] for t in settings["added_tokens"]}
        ranks = {}
        for token, number in model["vocab"].items():
            if token not in special:
                ends = token.endswith("</w>")
                ranks[bytes(written[c] for c in token.removesuffix("</w>")) + _END.encode() * ends] = number
        self.merger = tiktoken.Encoding("word ends", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=ranks, special_tokens={})
        self.next = ranks[_NEXT.encode()]

    def _plain_ids(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts in a row, and how many each part has."""
        if not len(parts):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        whole = pa.ListArray.from_arrays(pa.array([0, len(parts)], pa.int32()), parts)
        text = pc.binary_join(whole, pa.scalar(_NEXT, pa.large_string()))[0].as_py().lower() + _NEXT
        ids = np.array(self.merger.encode_ordinary(_PLAIN_SPLIT.sub(r"\g<0>" + _END, text)), np.uint32)
        ends = np.flatnonzero(ids == self.next)
        return ids[ids != self.next], np.diff(ends, prepend=-1) - 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin (with a
        closing offset).  Null counts as empty."""
        lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = lists.flatten().dictionary_encode()
        parts, where = coded.dictionary, coded.indices.to_numpy()
        other = pc.match_substring_regex(parts, _NOT_PLAIN).to_numpy(zero_copy_only=False)
        plain_ids, plain_sizes = self._plain_ids(parts.filter(pa.array(~other)))
        rest = [e.ids for e in self.tokenizer.encode_batch_fast(parts.filter(pa.array(other)).to_pylist(), add_special_tokens=False)]
        ids = np.concatenate([plain_ids, *(np.array(r, np.uint32) for r in rest)])
        sizes = np.zeros(len(parts), np.int64)
        sizes[~other], sizes[other] = plain_sizes, [len(r) for r in rest]
        order = np.argsort(other, kind="stable")  # plain parts first, as in ``ids``
        begin = np.zeros(len(parts), np.int64)
        begin[order] = np.cumsum(sizes[order]) - sizes[order]
        # Join the ids back by position: each part's stretch of ``ids``.
        each = sizes[where]
        ends = np.concatenate([[0], np.cumsum(each)])
        joined = ids[np.repeat(begin[where] - ends[:-1], each) + np.arange(ends[-1])]
        return joined, ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()]


@cache
def load_word_bpe(path: str | None = None) -> WordEndBpe:
    """Read a tokenizer's JSON file; by default ``word_bpe_49k.json`` in the
    folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return WordEndBpe(file.read())
