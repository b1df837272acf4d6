"""From raw documents to token ids: choose good text, drop exact and near
copies, mix sources to their target weights and encode the rest.

Every stage takes ``(spark, docs, sf_dir)``, works on all rows its predecessor
kept and returns rows with the columns of ``documents``; the last returns
token ids instead.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from adpulse.llm import exact, jobs, near, tokens
from adpulse.session import cut_lineage, run_path


#: Texts that Spark hands to Python at once.  Its default of 10,000 takes
#: hundreds of megabytes in each task when texts are long.
BATCH_ROWS = 1000


def _in_small_batches(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    @wraps(stage)
    def staged(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        # Stays set: the stage's rows are only made when they are written.
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, sf_dir)

    return staged


@_in_small_batches
def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Importance resampling towards documents labelled good."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return jobs.select_quality(docs, labels).where("selected").select(docs.columns)


@_in_small_batches
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts stays."""
    return exact.drop_copies(docs)


@_in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return near.drop_near_duplicates(docs)


@_in_small_batches
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token budgets by length, language and source; a document taken in
    several epochs is repeated."""
    return jobs.mix_documents(docs).select(docs.columns)


@_in_small_batches
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    bpe = tokens.load_bpe()
    # Saved in between, so that a task never runs the encoder and the decoder at once.
    encoded = cut_lineage(tokens.encode_texts(docs, bpe).select("doc_id", "lang", "source", "token_ids"))
    return tokens.decode_ids(encoded, bpe).withColumnRenamed("decoded", "text")


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's rows are
    written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = run_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
