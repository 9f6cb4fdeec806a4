"""A small convolutional network that tells toxic texts from others.

Every word is hashed to an embedding.  Filters over one, two and three neighbouring words
run along the whole text, the largest answer of each filter is kept, and a logistic unit
turns these into a score.  The network is trained in numpy on a bounded sample of labelled
documents.  The first dimension of an embedding starts from how much more often the word stands
in toxic texts than chance explains; a word that few labelled texts have stays at zero and says
nothing.

A score of 0.5 is the best cut over all languages.  For filtering there is also a cut for
each language, found on labelled documents that the training left out; a language with few
of them keeps 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.labelled import fold, labelled_sample
from riskloom.llm.text_arrays import LOWER, slices, word_buckets

BITS = 18
SAMPLE = 8_000
WIDTHS = (1, 2, 3)
FILTERS = 6
DIMENSIONS = 6
LEAST_LABELS = 30
LEAST_TEXTS = 3

_PADS = max(WIDTHS)
_OFFSETS = [(w, o) for w in WIDTHS for o in range(w)]


@dataclass
class Network:
    """The weights; ``cuts`` has the score from which a text of a language counts as toxic."""

    words: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    shift: float
    cuts: dict[str, float] = field(default_factory=dict)

    def answers(self, buckets: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Filter answers at every place, the padded words, and where each text begins."""
        texts = np.repeat(np.arange(len(counts)), counts)
        padded = np.full(len(buckets) + _PADS * (len(counts) + 1), 1 << BITS, dtype=np.int64)
        padded[np.arange(len(buckets)) + _PADS * (texts + 1)] = buckets
        begins = np.cumsum(counts) - counts + _PADS * np.arange(1, len(counts) + 1) - 1
        known = self.words[padded]
        out = np.empty((len(padded), len(WIDTHS) * FILTERS), dtype=np.float32)
        for i, width in enumerate(WIDTHS):
            own = out[:, i * FILTERS:(i + 1) * FILTERS]
            own[:] = self.bias[i * FILTERS:(i + 1) * FILTERS]
            for j, (w, back) in enumerate(_OFFSETS):
                if w == width:
                    own[back:] += (known @ self.filters[j])[:len(padded) - back]
        return out, padded, begins

    def scores(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The score of each text."""
        if not len(counts):
            return np.zeros(0)
        answers, _, begins = self.answers(buckets, counts)
        best = np.maximum(np.maximum.reduceat(answers, begins, axis=0), 0)
        return 1 / (1 + np.exp(-np.clip(best @ self.out + self.shift, -30, 30).astype(np.float64)))


def _best_cut(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the best F1, halfway between two neighbouring scores."""
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(toxic[order])
    ranked = np.append(scores[order], 0.0)
    f1 = np.where(ranked[:-1] > ranked[1:], 2 * hits / (np.arange(1, len(scores) + 1) + toxic.sum()), 0)
    best = int(np.argmax(f1))
    return float((ranked[best] + ranked[best + 1]) / 2)


def _first_embeddings(words: list[np.ndarray], toxic: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Embeddings from how many toxic and other texts have a word."""
    lists = [np.unique(x) for x in words]
    texts = np.bincount(np.concatenate(lists), minlength=(1 << BITS) + 1)
    hits = np.bincount(np.concatenate([x for x, t in zip(lists, toxic, strict=True) if t]), minlength=len(texts))
    share = toxic.mean()
    surprise = (hits - share * texts) / np.sqrt(share * (1 - share) * texts + 1)
    out = rng.normal(0, 0.05, (len(texts), DIMENSIONS))
    out[:, 0] = np.clip(surprise / 5, -1, 1)
    out[texts < LEAST_TEXTS] = 0
    return out.astype(np.float32)


def train(sample: dict[str, np.ndarray], epochs: int = 4, batch: int = 64, rate: float = 0.05, seed: int = 7) -> Network:
    """Fit the network on ``sample`` (hashed words, ``toxic``, ``lang``); a quarter of it sets the cuts.

    Without two classes to tell apart every text gets the same score, below 0.5.
    """
    rng = np.random.default_rng(seed)
    columns = len(WIDTHS) * FILTERS
    net = Network(np.zeros(((1 << BITS) + 1, DIMENSIONS), np.float32),
                  rng.normal(0, 0.7, (len(_OFFSETS), DIMENSIONS, FILTERS)).astype(np.float32),
                  np.full(columns, 0.1, np.float32), np.abs(rng.normal(0.3, 0.1, columns)).astype(np.float32)
                  * np.where(np.arange(columns) % 3 == 2, -1, 1).astype(np.float32), -1.0)
    words, toxic = sample["words"], np.asarray(sample["toxic"], dtype=np.float64)
    if len(set(toxic)) < 2:
        return net
    order = rng.permutation(len(words))
    held, fit = order[:len(order) // 4], order[len(order) // 4:]
    net.words = _first_embeddings([words[i] for i in fit], toxic[fit], rng)
    rare = ~net.words.any(axis=1)
    squares = [np.full(x.shape, 1e-6, np.float32) for x in (net.words, net.filters, net.bias, net.out)]
    shift_square = 1e-6
    for epoch in range(epochs):
        step = rate * (1 - 0.9 * epoch / epochs)
        order = rng.permutation(fit)
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            counts = np.array([len(words[i]) for i in rows])
            answers, padded, begins = net.answers(np.concatenate([words[i] for i in rows]), counts)
            best = np.maximum.reduceat(answers, begins, axis=0)
            pooled = np.maximum(best, 0)
            error = 1 / (1 + np.exp(-np.clip(pooled @ net.out + net.shift, -30, 30))) - toxic[rows]
            error /= len(rows)
            back = (error[:, None] * net.out * (best > 0)).astype(np.float32)
            # the place of each filter's largest answer takes the whole gradient
            text = np.repeat(np.arange(-1, len(rows)), np.diff(np.concatenate(([0], begins, [len(padded)]))))
            at_best = np.where(answers == best[np.maximum(text, 0)], np.arange(len(padded), dtype=np.int32)[:, None], len(padded))
            place = np.minimum.reduceat(at_best, begins, axis=0).ravel()
            column, share = np.tile(np.arange(columns), len(rows)), back.ravel()
            place, column, share = (x[share != 0] for x in (place, column, share))
            grad_filters, touched, moves = np.zeros_like(net.filters), [], []
            for j, (width, o) in enumerate(_OFFSETS):
                mine = column // FILTERS == WIDTHS.index(width)
                bucket, f, g = padded[place[mine] - o], column[mine] % FILTERS, share[mine]
                np.add.at(grad_filters[j].T, f, g[:, None] * net.words[bucket])
                touched.append(bucket)
                moves.append(g[:, None] * net.filters[j][:, f].T)
            bucket, inverse = np.unique(np.concatenate(touched), return_inverse=True)
            grad_words = np.zeros((len(bucket), DIMENSIONS), np.float32)
            np.add.at(grad_words, inverse, np.concatenate(moves))
            grad_words[rare[bucket]] = 0
            squares[0][bucket] += grad_words ** 2
            net.words[bucket] -= step * grad_words / np.sqrt(squares[0][bucket])
            grads = (grad_filters, back.sum(axis=0), (error @ pooled).astype(np.float32))
            for weight, square, grad in zip((net.filters, net.bias, net.out), squares[1:], grads, strict=True):
                square += grad ** 2
                weight -= step * grad / np.sqrt(square)
            shift_square += error.sum() ** 2
            net.shift -= step * error.sum() / np.sqrt(shift_square)
    if len(set(toxic[held])) == 2:
        def held_scores() -> np.ndarray:
            return net.scores(np.concatenate([words[i] for i in held]), np.array([len(words[i]) for i in held]))

        cut = np.clip(_best_cut(held_scores(), toxic[held]), 0.02, 0.98)
        net.shift -= float(np.log(cut / (1 - cut)))
        found, lang = held_scores(), sample["lang"][held]
        for name in sorted(set(lang)):
            own = lang == name
            if min(toxic[held][own].sum(), (1 - toxic[held][own]).sum()) >= LEAST_LABELS:
                net.cuts[name] = _best_cut(found[own], toxic[held][own])
    return net


def fit(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE) -> Network:
    """Train on at most ``sample_size`` labelled documents outside the test fold."""
    return train(labelled_sample(docs, labels, ["toxic"], sample_size, BITS))


def _batch_scores(net: Network, texts: pa.Array) -> np.ndarray:
    parts = [net.scores(*word_buckets(part, BITS)) for part in slices(texts, LOWER)]
    return np.concatenate(parts) if parts else np.zeros(0)


def _rejected(net: Network, scores: np.ndarray, langs: pa.Array) -> np.ndarray:
    return scores >= np.array([net.cuts.get(x, 0.5) for x in langs.to_pylist()], dtype=np.float64)


def score_texts(docs: DataFrame, net: Network) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted`` and ``rejected`` for every row of ``docs``.

    The score comes from the text alone, all of it; a null or empty text gets the score of no
    words.  ``rejected`` compares it with the cut of the document's ``lang``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _batch_scores(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(found), pa.array((found >= 0.5).astype(np.int32)),
                 pa.array(_rejected(shared.value, found, batch.column("lang")))],
                ["doc_id", "held_out", "score", "predicted", "rejected"])

    rows = docs.select(F.col("doc_id").cast("long"), (fold(F.col("doc_id")) == 0).alias("held_out"), "text", F.col("lang").cast("string"))
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int, rejected boolean")


def drop_toxic(docs: DataFrame, net: Network) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the network does not reject."""
    shared = docs.sparkSession.sparkContext.broadcast(net)
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _batch_scores(shared.value, batch.column(text))
            rejected = _rejected(shared.value, found, pc.cast(batch.column(lang), pa.string()))
            yield batch.filter(pa.array(~rejected))

    return docs.mapInArrow(keep, docs.schema)
