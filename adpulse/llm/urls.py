"""URL filtering by stated rules and by association rules learnt from labels.

FP-growth mines the combinations of URL tokens that go with a verdict.  Rules
that a shorter one makes superfluous are dropped; an inverted index from
tokens to rules then finds those that a URL satisfies.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.session import cut_lineage

BLOCK, ALLOW = "block", "allow"
_VERDICT = "verdict="


class TokenRule(NamedTuple):
    """URLs that hold all ``tokens`` get the verdict."""

    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: float


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z
    lower-cased; empty for null and for URLs without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where the host's rule says so."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def stated_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits, or null.

    A rule fits its host and all subdomains where the path starts with its own.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        own, slash, rest = rule.partition("/")
        fits.append(F.when(((host == own) | host.endswith("." + own)) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column) -> Column:
    """The host's labels and last two labels, and the words of the path;
    numbers of any value are one token."""
    labels = F.split(host, r"\.")
    site = F.concat(F.lit("site="), F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), "."))
    words = F.transform(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda w: F.regexp_replace(w, r"\d+", "0"))
    return F.array_distinct(F.concat(
        F.array(site), F.transform(labels, lambda x: F.concat(F.lit("host="), x)),
        F.transform(F.filter(words, lambda w: w != ""), lambda x: F.concat(F.lit("path="), x))))


def tokens_in_step(items: DataFrame, min_support: float) -> dict[str, list[str]]:
    """Frequent tokens of ``items`` that occur in exactly the same URLs: the
    first of each such group, with the others.

    URLs are told apart by a hash of their tokens; tokens are in step if the
    hashes of their URLs add up to the same.  Groups are few: no more than the
    tokens of a mean URL, divided by the support.
    """
    rows = items.select(F.explode("items").alias("token"), F.xxhash64("items").cast("decimal(20,0)").alias("a"),
                        F.xxhash64(F.lit(1), "items").cast("decimal(20,0)").alias("b"))
    seen = (rows.where(~F.col("token").startswith(_VERDICT)).groupBy("token")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("a").alias("a"), F.sum("b").alias("b"))
            .where(F.col("n") >= min_support * items.count()))
    groups = seen.groupBy("n", "a", "b").agg(F.array_sort(F.collect_list("token")).alias("tokens")).where(F.size("tokens") > 1)
    return {r["tokens"][0]: r["tokens"][1:] for r in groups.select("tokens").collect()}


def learn_rules(labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.6) -> list[TokenRule]:
    """Mine rules from ``labelled`` (``url``, ``blocked`` boolean).

    Kept are rules of at least this support and confidence whose shorter forms
    are all less certain.  Tokens that always occur together are mined as one
    and stand in a rule together; a long path seen many times would otherwise
    double the combinations with each of its words.
    """
    url = F.col("url")
    items = cut_lineage(labelled.where("blocked is not null").select(F.concat(
        url_tokens(url_host(url), url_path(url)),
        F.array(F.when(F.col("blocked"), _VERDICT + BLOCK).otherwise(_VERDICT + ALLOW))).alias("items")))
    together = tokens_in_step(items, min_support)
    spare = F.array(*(F.lit(t) for others in together.values() for t in others)).cast("array<string>")
    model = (FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
             .fit(items.select(F.array_except("items", spare).alias("items"))))
    mined = (model.associationRules.where(F.element_at("consequent", 1).startswith(_VERDICT))
             .select("antecedent", F.element_at("consequent", 1).alias("verdict"), "confidence", "support").collect())
    whole = lambda tokens: frozenset(t for first in tokens for t in (first, *together.get(first, ())))
    rules = sorted((TokenRule(whole(r["antecedent"]), r["verdict"].removeprefix(_VERDICT), r["confidence"], r["support"])
                    for r in mined), key=lambda r: (len(r.tokens), sorted(r.tokens)))
    kept: dict[str, list[TokenRule]] = defaultdict(list)
    for rule in rules:
        if not any(r.tokens < rule.tokens and r.confidence >= rule.confidence for r in kept[rule.verdict]):
            kept[rule.verdict].append(rule)
    return [r for own in kept.values() for r in own]


def learnt_verdict(tokens: Column, rules: list[TokenRule], default: str = ALLOW) -> Column:
    """The verdict of the most certain rule a URL satisfies; of equally
    certain ones the better supported, then a blocking one."""
    index: dict[str, list[int]] = defaultdict(list)
    for number, rule in enumerate(rules):
        for token in rule.tokens:
            index[token].append(number)

    @F.arrow_udf("string")
    def judge(column: pa.Array) -> pa.Array:
        out = []
        for own in column.to_pylist():
            met: dict[int, int] = defaultdict(int)
            for token in own:
                for number in index.get(token, ()):
                    met[number] += 1
            fit = [rules[i] for i, n in met.items() if n == len(rules[i].tokens)]
            best = max(fit, key=lambda r: (r.confidence, r.support, r.verdict), default=None)
            out.append(best.verdict if best else default)
        return pa.array(out, pa.string())

    return judge(tokens)


def filter_urls(pages: DataFrame, stated: dict[str, str], learnt: list[TokenRule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the stated rule that applies, or null)
    and ``verdict`` (its verdict, else the learnt one) to every row.  Columns
    of these names are replaced."""
    link = F.col(url).cast("string")
    parts = pages.withColumn("__link", link).withColumns({"host": url_host(F.col("__link")), "path": url_path(F.col("__link"))})
    ruled = parts.drop("__link").withColumn("rule", stated_rule(F.col("host"), F.col("path"), stated))
    told = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in stated.items()), F.lit(None).cast("string"))
    return (ruled.withColumn("__learnt", learnt_verdict(url_tokens(F.col("host"), F.col("path")), learnt))
            .withColumn("verdict", F.coalesce(told, "__learnt")).drop("__learnt"))
