"""Text functions against plain Python: CSV cells against the csv module,
word terms against the regex module."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter

import regex
from pyspark.sql import functions as F

from adpulse.functions import text
from adpulse.operators import search as S


def _lines(spark, lines):
    return spark.createDataFrame([("/kw/t.csv", i + 1, line) for i, line in enumerate(lines)],
                                 "path string, line_no bigint, line string")


def test_cells_match_the_csv_module(spark):
    rnd = random.Random(7)
    alphabet = ["a", "B", " ", ",", '"', "搜", "é", "1", "-", "."]
    rows = []
    for _ in range(300):
        cells = ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 6)))
                 for _ in range(rnd.randrange(1, 8))]
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(cells)
        if buf.getvalue():
            rows.append((buf.getvalue(), cells))
    got = {r.line_no: r.cells for r in S.parse_keyword_lines(
        _lines(spark, [line for line, _ in rows])).collect()}
    for i, (line, cells) in enumerate(rows):
        want = next(csv.reader([line]))
        assert got[i + 1] == want == cells, line


def test_word_terms_match_the_regex_module(spark):
    # Made-up texts with full-width letters, accents, combining marks,
    # dotted capitals, digits inside words and Han characters.
    texts = ["Ｆｕｌｌ width ＡＢＣ", "café CAFÉ café", "İstanbul ßtraße",
             "abc123def 4,5 x-y.z@w", "搜索engine引擎2024", "naïve—coöperate", ""]
    docs = spark.createDataFrame([("/d", i + 1, "u", t) for i, t in enumerate(texts)],
                                 "path string, line_no bigint, url string, text string")
    got = Counter()
    for r in S.tokenize_words(docs).collect():
        got[(r.line_no, r.term)] += r.tf
    want = Counter()
    for i, t in enumerate(texts):
        for term in regex.findall(r"\p{Latin}+|[0-9]+", t.lower()):
            want[(i + 1, term)] += 1
    assert got == want


def test_fine_terms_match_a_brute_force(spark):
    rnd = random.Random(11)
    han = "搜索引擎浏览器地图"
    latin = ["web", "Mail", "x.y", "a-b", "p@q", "618", "c++", "ÉTÉ"]
    lines = []
    for i in range(120):
        cells = []
        for _ in range(rnd.randrange(1, 6)):
            if rnd.random() < 0.5:
                cells.append("".join(rnd.choice(han) for _ in range(rnd.randrange(1, 7))))
            else:
                cells.append(rnd.choice(latin))
        lines.append(f"u{i}.example.com," + ",".join(cells))
    rows = S.parse_keyword_lines(_lines(spark, lines))
    docs = S.keyword_documents(rows)
    got = Counter()
    for r in S.tokenize_fine(docs, S.han_dictionary(rows)).collect():
        got[(r.line_no, r.term)] += r.tf
    dictionary = {c.lower() for line in lines for c in line.split(",")
                  if regex.fullmatch(r"\p{Han}{2,4}", c.lower())}
    want = Counter()
    for i, line in enumerate(lines):
        t = line.lower()
        for pattern in (r"\p{Latin}+|[0-9]+", r"[a-z0-9]+(?:[#&+.@_-][a-z0-9]+)+"):
            for term in regex.findall(pattern, t):
                want[(i + 1, term)] += 1
        for run in regex.findall(r"\p{Han}+", t):
            want[(i + 1, run)] += 1
            for k in range(2, min(4, len(run) - 1) + 1):
                for s in range(len(run) - k + 1):
                    if run[s:s + k] in dictionary:
                        want[(i + 1, run[s:s + k])] += 1
    assert got == want


def test_long_quoted_cells(spark):
    long = "x" * 200_000
    lines = [f'u,"{long}",z', 'u,"' + '""' * 3000 + '",z', "u,a\r\r"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = [r.cells for r in df.orderBy("i").select(text.csv_cells(text.clean_line(F.col("line"))).alias("cells")).collect()]
    assert got == [["u", long, "z"], ["u", '"' * 3000, "z"], ["u", "a\r"]]
