"""URL rules, chat windows and embeddings, against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from adpulse.llm import chat, jobs, urls, vectors


def test_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((40, 16))
    rows = [(i, (centres[i % 40] + draw.standard_normal(16) * draw.choice([0, 0.05, 0.4])).tolist(), i % 3) for i in range(600)]
    rows += [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [math.nan] * 16, 1), (1003, [None, 1.0], 1), (1004, [], 1),
             (1005, rows[0][1], None), (1006, rows[0][1], 0), (1007, [1.0, 2.0], 0), (1008, [2.0, 4.0], 0), (1009, [math.inf, 1.0], 0)]
    got = {r.vec_id: r for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(got) == len(rows)
    fit = [(i, np.float32(v).astype(float), label) for i, v, label in rows if label is not None and v and None not in v
           and np.isfinite(v).all() and any(v)]
    near = {i: {j for j, w, m in fit if i != j and m == label and len(v) == len(w)
                and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93} for i, v, label in fit}
    for i, _, _ in rows:
        seen, todo = {i}, [i]
        while todo:
            todo += (more := near.get(todo.pop(), set()) - seen)
            seen |= more
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (len(near.get(i, ())), min(seen), min(seen) == i), i


def test_windows_read_back_as_written(spark):
    # Made-up turns, full of the template's own marks.
    draw = random.Random(2)
    bits = ["\\", "#", "##", "###", "</turn>", "\n", ":", "a b c d e f g h", "<", "é😀"]
    say = lambda: "".join(draw.choice(bits) for _ in range(draw.randrange(25)))
    rows = [(c, t, "system" if t == 0 and c % 2 else draw.choice(["user", "assistant", "a:\n#"]), say())
            for c in range(60) for t in range(draw.randrange(1, 30))] + [(99, 0, None, None), (99, 1, "assistant", "long " * 500)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat.format_conversations(turns, budget=120, history=30)
    got = {r.conv_id: r for r in chat.read_back(windows).collect()}
    for c in {r[0] for r in rows}:
        own = [(role or "", text or "") for conv, _, role, text in rows if conv == c]
        trained = "".join(text for role, text in own if role == "assistant")
        assert got[c].n_turns == len(own)
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    for window in windows.collect():
        turns_in = chat.read_turns(window.text)
        if window.window and window.conv_id % 2 and window.conv_id != 99:
            assert turns_in[0][0] == "system"
        new = chat.read_turns(window.text[window.new_from:])
        assert new and (len(new) == 1 or len(window.text) <= 4 * 120)
    assert chat.read_back(chat.format_conversations(turns.limit(0))).count() == 0


def test_url_parts_and_stated_rules(spark):
    cases = {"HTTP://A.Example.NET/en/1?q#f": ("a.example.net", "/en/1", "example.net/en/", "allow"),
             "http://x.net/fr/": ("x.net", "/fr/", "net/", "block"), "http://x.net": ("x.net", "", None, "allow"),
             "http://subnet/": ("subnet", "/", None, "allow"), "x.net/a": ("", "", None, "allow"), None: ("", "", None, "allow"),
             "http://a.org/fr/\nb?x://y": ("a.org", "/fr/\nb", "org/fr/", "allow"), "a?b://c.net/d": ("c.net", "/d", "net/", "block"),
             "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"), "://": ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "clash") for u in cases], "url string, verdict string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.filter_urls(pages, jobs.URL_RULES, []).collect()}
    assert got == cases


def test_learnt_rules_find_the_bad_combination(spark):
    links = [(f"http://{h}.{d}/{p}/{i}", h == "ads" and p == "promo") for i in range(20)
             for h in ("ads", "www") for d in ("one.com", "two.org") for p in ("promo", "news")]
    rules = urls.learn_rules(spark.createDataFrame(links, "url string, blocked boolean"), 0.05, 0.9)
    assert urls.TokenRule(frozenset({"host=ads", "path=promo"}), "block", 1.0, 0.25) in rules
    pages = spark.createDataFrame([("http://ads.new.com/promo/7",), ("http://ads.one.com/news/7",), ("http://other/",)], "url string")
    assert {r.url: r.verdict for r in urls.filter_urls(pages, {}, rules).collect()} == {
        "http://ads.new.com/promo/7": "block", "http://ads.one.com/news/7": "allow", "http://other/": "allow"}
    assert urls.learn_rules(spark.createDataFrame([], "url string, blocked boolean")) == []


def test_long_paths_are_mined_as_one(spark):
    # Made-up URLs: one page of 40 path words, labelled ten times, and ten others.
    long = "http://spam.test/" + "/".join(f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40))
    links = [(long, True)] * 10 + [(f"http://good.test/{w}", False) for w in "abcdefghij"]
    rules = urls.learn_rules(spark.createDataFrame(links, "url string, blocked boolean"), 0.05, 0.9)
    blocking = [r for r in rules if r.verdict == "block"]
    assert len(blocking) == 1 and len(blocking[0].tokens) == 42 and blocking[0].support == 0.5
    pages = spark.createDataFrame([(long,), ("http://good.test/new",), ("http://other.test/waa",)], "url string")
    assert [r.verdict for r in urls.filter_urls(pages, {}, rules).collect()] == ["block", "allow", "allow"]


def test_rule_matching_equals_a_plain_loop(spark):
    # Made-up rules and URLs over five tokens.
    tokens = [f"path={w}" for w in "abcde"]
    sets = [{t for i, t in enumerate(tokens) if n >> i & 1} for n in range(1, 32)]
    rules = [urls.TokenRule(frozenset(s), "block" if len(s) % 2 else "allow", (7 * i % 10) / 10, 0.1) for i, s in enumerate(sets) if i % 3]
    rows = spark.createDataFrame([(sorted(s),) for s in sets], "tokens array<string>")
    for row in rows.select("tokens", urls.learnt_verdict(rows.tokens, rules).alias("verdict")).collect():
        fit = [r for r in rules if r.tokens <= set(row.tokens)]
        assert row.verdict == (max(fit, key=lambda r: (r.confidence, r.support, r.verdict)).verdict if fit else "allow")
