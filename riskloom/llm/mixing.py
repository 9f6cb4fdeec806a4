"""Mixing documents to target shares of domains that are only known softly.

A linear classifier, trained on a bounded sample of labelled documents, gives every document
a probability for each domain.  A document then gets a rate, the number of copies it should
have on average, so that the expected tokens of each domain meet its target.  The rates
solve a least-squares problem (miss the targets little, stay close to one copy each) under
the condition that no rate is negative, by projected gradient steps.

A step needs only the domains' current totals.  A document's rate follows from its own
probabilities and the steps so far, so Spark sums the totals in one pass over a slim table
for each step, and the driver holds one short vector per step.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.labelled import labelled_sample
from riskloom.llm.storage import Scratch
from riskloom.llm.text_arrays import LETTERS_AND_SIGNS, LOWER, slices, word_buckets

BITS = 16
SAMPLE = 8_000
STEPS = 12
CLOSENESS = 0.02
RIDGE = 1e-6


def train(words: list[np.ndarray], domain: np.ndarray, domains: int, epochs: int = 15, rate: float = 0.5) -> np.ndarray:
    """Softmax weights of shape (buckets + 1, domains) over a text's mean word; the last row is the bias.

    Without labelled documents every domain gets the same probability.
    """
    weights = np.zeros(((1 << BITS) + 1, domains))
    if not len(words):
        return weights
    counts = np.array([len(x) for x in words])
    # the driver holds the words of the whole sample at once, so arrays with a place for each are few and narrow
    flat, owner = np.concatenate(words).astype(np.int32, copy=False), np.repeat(np.arange(len(words), dtype=np.int32), counts)
    share = 1 / np.maximum(counts, 1)
    truth = np.eye(domains)[domain]
    weights[-1] = np.log((truth.sum(axis=0) + 1) / (len(words) + domains))
    squares = np.full(weights.shape, 1e-8)
    for _ in range(epochs):
        known = _posteriors(weights, flat, counts)
        error = (known - truth) / len(words)
        grad = np.stack([np.bincount(flat, (share * error[:, d])[owner], minlength=len(weights)) for d in range(domains)], axis=1)
        grad[-1] = error.sum(axis=0)
        squares += grad ** 2
        weights -= rate * grad / np.sqrt(squares)
    return weights


def _posteriors(weights: np.ndarray, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Domain probabilities of texts that lie one after another in ``buckets``."""
    ends = np.cumsum(counts)
    logits = np.empty((len(counts), weights.shape[1]))
    for d in range(weights.shape[1]):
        sums = np.zeros(len(buckets) + 1)
        np.cumsum(weights[buckets, d], out=sums[1:])
        logits[:, d] = (sums[ends] - sums[ends - counts]) / np.maximum(counts, 1) + weights[-1, d]
    logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return logits / logits.sum(axis=1, keepdims=True)


def domain_posteriors(docs: DataFrame, labels: DataFrame, domain: Column, domains: int, sample_size: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``n_tokens`` (words and runs of signs in the whole text) and ``posteriors`` for every row of ``docs``.

    ``domain`` is an expression over ``labels`` that gives a number from 0 to ``domains - 1``.
    """
    sample = labelled_sample(docs, labels.select("doc_id", domain.cast("int").alias("domain")), ["domain"], sample_size, BITS,
                             LETTERS_AND_SIGNS)
    weights = docs.sparkSession.sparkContext.broadcast(train(sample["words"], sample["domain"].astype(int), domains))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), LOWER):
                buckets, counts = word_buckets(part, BITS, LETTERS_AND_SIGNS)
                found = pa.array(_posteriors(weights.value, buckets, counts).ravel())
                offsets = pa.array(np.arange(part.rows + 1) * domains, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, part.rows), pa.array(counts.astype(np.int64)),
                     pa.ListArray.from_arrays(offsets, found)], ["doc_id", "n_tokens", "posteriors"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        classify, "doc_id long, n_tokens long, posteriors array<double>")


def _rate(steps: list[np.ndarray], pull: float) -> Column:
    """The rate after all ``steps``; each moves it by its vector's product with the posteriors and towards one."""
    if not steps:
        return F.lit(1.0)
    moves = ", ".join(f"array({', '.join(f'{x!r}D' for x in step.tolist())})" for step in steps)
    product = " - ".join(f"step[{d}] * posteriors[{d}]" for d in range(len(steps[0])))
    return F.expr(f"aggregate(array({moves}), 1D, (rate, step) -> greatest(0D, rate - {pull!r}D * (rate - 1) - {product}))")


def fit_rates(known: DataFrame, targets: list[float], steps: int = STEPS, closeness: float = CLOSENESS) -> DataFrame:
    """``known`` (``n_tokens``, ``posteriors``) with the ``rate`` of every row.

    ``targets`` are the domains' shares of the tokens, which stay as many in total.  A domain that no
    document can belong to is missed.  ``closeness`` weighs the rates' distance from one.
    """
    goal = np.array(targets, dtype=float) / sum(targets)
    count = range(len(goal))
    rows = known.agg(F.sum("n_tokens"), *[F.sum(F.col("n_tokens") * F.col("posteriors")[a] * F.col("posteriors")[b])
                                          for a in count for b in count]).first()
    if not rows[0]:
        return known.withColumn("rate", F.lit(1.0))
    # misses are weighed by the inverse of the domains' overlap, so that similar domains converge as fast as others
    overlap = np.array(rows[1:]).reshape(len(goal), -1) / rows[0]
    weigh = np.linalg.inv(overlap + RIDGE * np.eye(len(goal)))
    size = 1 / (1 + closeness)
    taken: list[np.ndarray] = []
    for _ in range(steps):
        rate = _rate(taken, size * closeness)
        sums = known.select("n_tokens", "posteriors", rate.alias("rate")).agg(
            *[F.sum(F.col("rate") * F.col("n_tokens") * F.col("posteriors")[d]) for d in count]).first()
        miss = np.array(sums) / rows[0] - goal
        taken.append(size * weigh @ miss)
    return known.withColumn("rate", _rate(taken, size * closeness))


def mixing_rates(docs: DataFrame, labels: DataFrame, domain: Column, targets: list[float]) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``posteriors``, ``rate`` and ``copies`` for every row of ``docs``.

    ``copies`` is the rate rounded up or down by a hash of ``doc_id``, so that it meets the rate on average.
    A text without words has a rate too; null ids share one draw.  An empty table gives an empty result.
    """
    known = Scratch(docs.sparkSession, "mixing").save(domain_posteriors(docs, labels, domain, len(targets)), "posteriors")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    return fit_rates(known, targets).withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))


def mix(docs: DataFrame, labels: DataFrame, domain: Column, targets: list[float]) -> DataFrame:
    """The rows of ``docs``, each as often as its mixing rate asks for, with all their columns.

    Rows that share a ``doc_id`` get the copies of the first of them.
    """
    copies = (mixing_rates(docs, labels, domain, targets).groupBy(F.col("doc_id").alias("_mixed_id"))
              .agg(F.max("copies").alias("_copies")).where("_copies > 0"))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_mixed_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*columns))
