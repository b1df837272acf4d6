"""Toxic passages of documents, by maximum-scoring segments.

Words get log-odds of occurring in toxic rather than clean documents, with a
Dirichlet prior from both.  A linear scan then finds every maximal run of
words whose scores add up highest, and extreme-value statistics tell which
runs a clean text of that length would hardly contain.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.tally import tally
from adpulse.llm.words import Block, Words, find_words, mix, row_of, text_blocks

SLOTS = 1 << 20
#: Bytes of a word's beginning that are scored beside the whole word, so that
#: an inflected form not seen in training still counts.
STEMS = (4, 5)
#: What every word costs, so that runs end when toxic words cease.
STEP = 0.7


class ToxicityModel(NamedTuple):
    """Word scores by slot, the decay of chance scores, the chance runs per
    word, and the weights that turn a document's evidence into a probability."""

    scores: np.ndarray
    decay: float
    rate: float
    weights: np.ndarray


def _slots(block: Block, words: Words) -> np.ndarray:
    """Slots of each word and of its stems, one column each."""
    columns = [words.hashes]
    for length in STEMS:
        value = np.full(len(words.begin), length, np.uint64)
        for i in range(length):
            at = np.minimum(words.begin + i, words.end - 1)
            value = value * np.uint64(257) + np.where(words.begin + i < words.end, block.data[at], 0).astype(np.uint64)
        columns.append(mix(value))
    return (np.stack(columns, axis=1) & np.uint64(SLOTS - 1)).astype(np.int64)


def _add_labelled(batch: pa.RecordBatch, totals: np.ndarray) -> None:
    """Count the documents of each class that hold each slot; the last two
    places count the documents."""
    toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
    for block in text_blocks(batch.column(0)):
        words = find_words(block)
        slots = _slots(block, words)
        rows = row_of(words.first)
        pairs = np.unique(np.repeat(rows, slots.shape[1]) * SLOTS + slots.ravel())
        label = toxic[slice(*block.rows)]
        np.add.at(totals, label[pairs // SLOTS] * SLOTS + pairs % SLOTS, 1)
        totals[2 * SLOTS:] += np.bincount(label, minlength=2)


def word_scores(clean: np.ndarray, toxic: np.ndarray, documents: np.ndarray, prior: float = 4.0) -> np.ndarray:
    """Log-odds of toxic against clean documents, given how many of each hold
    a word and how many there are.  The prior spreads ``prior`` documents over
    the classes as all documents are spread."""
    n_clean, n_toxic = documents[0] + 1.0, documents[1] + 1.0
    seen = np.maximum(clean + toxic, 0)
    share = (seen + 0.1) / (n_clean + n_toxic)
    odds = np.log((toxic + prior * share) / (n_toxic + prior) / ((clean + prior * share) / (n_clean + prior)))
    # A word seen in few documents says little: draw it towards zero.
    return (odds * seen / (seen + prior)).astype(np.float32)


def best_runs(before: list[float], after: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring runs, given the running total before and after each
    positive word: (first word, last word, score), in one linear scan."""
    runs: list[list] = []  # total before, total after, first, last, nearest earlier run that begins lower
    for k, (low, high) in enumerate(zip(before, after)):
        run = [low, high, k, k, -1]
        j = len(runs) - 1
        while True:
            while j >= 0 and runs[j][0] >= run[0]:
                j = runs[j][4]
            if j < 0 or runs[j][1] >= run[1]:
                break
            run[0], run[2] = runs[j][0], runs[j][2]
            j, keep = runs[j][4], j
            del runs[keep:]
        run[4] = j
        runs.append(run)
    return [(first, last, high - low) for low, high, first, last, _ in runs]


def _scored(texts: pa.Array, score):
    """Per text: number of words, and its runs as (begin byte, end byte, score).
    ``score`` gives the scores of slots, and may look at their rows."""
    for block in text_blocks(texts):
        words = find_words(block)
        value = score(_slots(block, words), block.rows[0] + row_of(words.first)).max(axis=1).astype(float) - STEP
        total = np.concatenate([[0.0], np.cumsum(value)])
        up = np.flatnonzero(value > 0)
        cuts = np.searchsorted(up, words.first).tolist()
        before, after = total[up].tolist(), total[up + 1].tolist()
        begin, end = words.begin[up].tolist(), words.end[up].tolist()
        counts, starts = np.diff(words.first).tolist(), block.offsets.tolist()
        for i, n in enumerate(counts):
            a, b = cuts[i], cuts[i + 1]
            runs = best_runs(before[a:b], after[a:b])
            yield n, [(begin[a + f] - starts[i], end[a + t] - starts[i], s) for f, t, s in runs]


def _evidence(n: int, runs: list, decay: float, rate: float) -> tuple[float, float]:
    """How far the best run, and all runs together, exceed what chance gives
    in ``n`` words: minus the logarithm of the expected number of such runs."""
    chance = np.log(rate * max(n, 1))
    over = [max(0.0, decay * s - chance) for _, _, s in runs]
    return (max(over), sum(over)) if over else (0.0, 0.0)


def _fit_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic weights by Newton steps, lightly held towards zero."""
    x = np.column_stack([np.ones(len(x)), np.log1p(x)])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.01 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), slope)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", max_labels: int = 100_000) -> ToxicityModel:
    """Learn from at most ``max_labels`` labelled documents (those whose keys
    hash lowest; 100,000 by default, so the labels are safe to broadcast).

    Rows without a label or key are left out.  Without any labelled toxic
    document every text scores as the labels' share of toxic ones.
    """
    spark = docs.sparkSession
    known = (labels.select(F.col(key).alias("__key"), F.col(label).cast("int").alias("__label"))
             .where("__key is not null and __label in (0, 1)").distinct()
             .orderBy(F.xxhash64("__key"), "__key", "__label").limit(max_labels))
    rows = (docs.select(F.lower(F.col(text).cast("string")).alias("text"), F.col(key).alias("__key"))
            .join(F.broadcast(known), "__key").select("text", "__label"))
    totals = tally(rows, _add_labelled, 2 * SLOTS + 2)
    shared = spark.sparkContext.broadcast(totals)

    def runs(batches):
        """Runs of the labelled documents, each scored as if it had not been
        counted itself."""
        held, documents = shared.value[:2 * SLOTS], shared.value[2 * SLOTS:]
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)

            def score(slots, row):
                own = toxic[row][:, None]
                return word_scores(held[slots] - (1 - own), held[slots + SLOTS] - own, documents)

            found = list(_scored(batch.column(0), score))
            yield pa.record_batch(
                [batch.column(1), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([[s for *_, s in r] for _, r in found], pa.list_(pa.float64()))], ["label", "n", "scores"])

    seen = rows.mapInArrow(runs, "label int, n long, scores array<double>").toArrow().to_pylist()
    clean = [(r["n"], s) for r in seen if r["label"] == 0 for s in r["scores"]]
    words = sum(r["n"] for r in seen if r["label"] == 0)
    # Chance runs fall off exponentially: mean excess gives the decay, their
    # number per word the rate.
    values = np.array([s for _, s in clean]) if clean else np.ones(1)
    decay = 1 / max(float(values.mean()), 0.05)
    rate = max(len(clean), 1) / max(words, 1)
    x = np.array([_evidence(r["n"], [(0, 0, s) for s in r["scores"]], decay, rate) for r in seen]).reshape(-1, 2)
    y = np.array([r["label"] for r in seen], float)
    scores = word_scores(totals[:SLOTS], totals[SLOTS:2 * SLOTS], totals[2 * SLOTS:])
    return ToxicityModel(scores, decay, rate, _fit_weights(x, y))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", significance: float = 0.01) -> DataFrame:
    """Add ``toxicity`` (0 to 1, at least 0.5: likely toxic) and ``toxic_passages``
    (begin and end byte within the lower-cased text, score, expected number of
    such runs by chance; those below ``significance``) to every row.

    Only the text is looked at, all of it.  Null and empty texts have no
    passage and score as texts without evidence.  Columns of these names are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = "begin int, end int, score double, expected double"

    @F.arrow_udf(f"struct<score double, passages array<struct<{passage.replace(' ', ':').replace(',:', ',')}>>>")
    def judged(texts: pa.Array) -> pa.Array:
        m = shared.value
        found = list(_scored(texts, lambda slots, _: m.scores[slots]))
        x = np.array([_evidence(n, runs, m.decay, m.rate) for n, runs in found]).reshape(-1, 2)
        score = 1 / (1 + np.exp(-np.clip(m.weights[0] + np.log1p(x) @ m.weights[1:], -30, 30)))
        passages = [[{"begin": a, "end": b, "score": s, "expected": e} for a, b, s in runs
                     if (e := m.rate * n * float(np.exp(-m.decay * s))) < significance] for n, runs in found]
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("expected", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(score), pa.array(passages, kind)], ["score", "passages"])

    return (docs.withColumn("__judged", judged(F.lower(F.col(text).cast("string"))))
            .withColumns({"toxicity": F.col("__judged.score"), "toxic_passages": F.col("__judged.passages")})
            .drop("__judged"))
