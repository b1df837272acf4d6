"""The text operators applied to a folder of Parquet tables.

Each job reads ``<base>/<table>.parquet`` and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import (chat, exact, mixing, near, packing, passages, phrases, quality, targets, tokens, toxicity, urls,
                         vectors, wordends)
from adpulse.session import cut_lineage

#: Hosts and paths that are blocked or allowed whatever the learnt rules say.
URL_RULES = {"net/": urls.BLOCK, "example.net/en/": urls.ALLOW, "example.com/de/": urls.BLOCK, "org/fr/": urls.ALLOW}

#: Token weights of text lengths in the training mix; languages and sources
#: below them weigh by their size.
MIX_WEIGHTS = {("note",): 0.08, ("article",): 0.6, ("book",): 0.32}


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return (exact.mark_copies(_table(spark, base, "documents"))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def select_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Draw as large a share of ``docs`` as the labels call good, those most
    like good text."""
    good = labels.where("quality = 1")
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    return quality.resample(docs, quality.fit_ratio(docs, good), 1.0 if share is None else share)


def quality_sample(spark: SparkSession, base: str) -> DataFrame:
    """Each document's importance weight, its draw and whether it is selected."""
    return (select_quality(_table(spark, base, "documents"), _table(spark, base, "labels"))
            .select("doc_id", "log_ratio", "draw", "selected"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked.

    Rules are learnt from pages whose path ends in the number of a labelled
    document; bad and toxic ones count as blocked.
    """
    pages = _table(spark, base, "pages")
    number = F.regexp_extract(urls.url_path(F.col("url")), r"/(\d{1,18})[^/\d]*/?$", 1)
    labelled = (pages.select("url", number.try_cast("long").alias("doc_id"))
                .join(_table(spark, base, "labels"), "doc_id")
                .select("url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked")))
    return (urls.filter_urls(pages, URL_RULES, urls.learn_rules(labelled))
            .select("page_id", "host", "path", "rule", "verdict"))


def mix_documents(docs: DataFrame, budget_share: float = 0.9) -> DataFrame:
    """Mix documents by length, language and source; ``domain`` is added."""
    length = F.coalesce(F.length("text"), F.lit(0))
    domain = F.when(length < 1_000, "note").when(length < 10_000, "article").otherwise("book")
    return mixing.mix_sources(docs.withColumn("domain", domain), ["domain", "lang", "source"], budget_share, MIX_WEIGHTS)


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """The documents of the training mix, one row per epoch that holds them."""
    return mix_documents(_table(spark, base, "documents")).select("doc_id", "domain", "lang", "source", "n_chars", "epoch")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of 50 words or more that several documents hold."""
    return passages.shared_passages(_table(spark, base, "documents"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Check sums of every document's token ids and of the text they decode to."""
    bpe = tokens.load_bpe()
    encoded = tokens.encode_texts(_table(spark, base, "documents").select("doc_id", "text"), bpe).drop("text")
    return tokens.decode_ids(encoded, bpe).select(
        "doc_id", F.expr("length(token_ids) div 4").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def linked_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of near-duplicate embeddings."""
    return vectors.link_vectors(_table(spark, base, "embeddings"))


def near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """The class of near-duplicates each document belongs to."""
    return near.near_duplicates(_table(spark, base, "documents"))


def conversation_check(turns: DataFrame) -> DataFrame:
    """Format conversations as training windows and read them back."""
    return chat.read_back(chat.format_conversations(turns))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's toxicity.  A fifth of the labels, by a hash of the
    document, is held out of training."""
    docs, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_passages")


def collocations(spark: SparkSession, base: str) -> DataFrame:
    """The strongest phrases of each language."""
    return phrases.find_collocations(_table(spark, base, "documents"))


def target_sample(spark: SparkSession, base: str) -> DataFrame:
    """A tenth of the documents, drawn for words like those of the benchmark."""
    return targets.resample_to_target(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def packed_sequences(docs: DataFrame, end_id: int = 2) -> DataFrame:
    """All pieces of ``docs`` with their token ids and places in training sequences."""
    return packing.pack_pieces(cut_lineage(packing.cut_documents(docs, wordends.load_word_bpe(), end_id)))


def packed_pieces(spark: SparkSession, base: str, end_id: int = 2) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a
    check sum in place of its token ids."""
    pieces = packing.cut_documents(_table(spark, base, "documents"), wordends.load_word_bpe(), end_id)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack_pieces(cut_lineage(pieces))
