"""Expressions for keyword CSV lines and tokenization.

All run as Java regular expressions inside the JVM; no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV cell after its leading comma (the line gets one prepended, so no
# match is empty): an optional quoted part (a quote is written as two
# quotes; an unclosed quote runs to the end of the line), then any unquoted
# rest up to the next comma.
_CELL = r',((?:"(?:[^"]++|"")*+(?:"|$))?[^,]*)'
_QUOTED = r'^"((?:[^"]++|"")*+)"?'
_AFTER_QUOTED = r'^"(?:[^"]++|"")*+"?(.*)$'

# Terms: runs of Latin-script letters, runs of ASCII digits.
WORD_PATTERN = r"\p{IsLatin}+|[0-9]+"
# Compounds such as host names: alphanumeric runs joined by # & + . @ _ -.
COMPOUND_PATTERN = r"[a-z0-9]+(?:[#&+.@_-][a-z0-9]+)+"
# Maximal runs of Han characters.
HAN_RUN_PATTERN = r"\p{IsHan}+"
# A dictionary word: 2 to 4 Han characters.
HAN_WORD_PATTERN = r"\A\p{IsHan}{2,4}\z"


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), r"\r\z", "")


def _unquote(cell: Column) -> Column:
    quoted = F.replace(F.regexp_extract(cell, _QUOTED, 1), F.lit('""'), F.lit('"'))
    rest = F.regexp_extract(cell, _AFTER_QUOTED, 1)
    return F.when(cell.startswith('"'), F.concat(quoted, rest)).otherwise(cell)


def csv_cells(line: Column) -> Column:
    """The cells of one CSV record, in order, spaces and empties kept."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), 1), _unquote)


def terms(text: Column, pattern: str) -> Column:
    """All left-to-right, longest, non-overlapping matches of ``pattern``."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def han_substrings(run: Column, shortest: int = 2, longest: int = 4) -> Column:
    """Every substring of a Han run (every start) with a length from
    ``shortest`` to min(``longest``, run length - 1)."""
    n = F.length(run)
    lengths = F.sequence(F.lit(shortest), F.least(F.lit(longest), n - 1))
    return F.when(n > shortest, F.flatten(F.transform(
        lengths, lambda k: F.transform(F.sequence(F.lit(1), n - k + 1),
                                       lambda s: F.substr(run, s, k)))))
