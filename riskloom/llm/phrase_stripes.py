"""Phrases whose words stand together more often than chance, counted in stripes.

A stripe belongs to the first word of a phrase and counts everything that follows it, one word
or two.  Tasks build stripes for the texts they read, and stripes of equal words are merged element by
element.  So there are never more stripes than words, however many phrases become frequent as
the texts grow.  A merged stripe tells how often each phrase occurs.

Words are numbered by 64-bit hashes of language and word.  The vocabulary, counted first,
proves that no two words share a number; otherwise all numbers are drawn again.  A phrase can
only be frequent if its parts are, so two passes over the texts count two and three words,
each leaving out places that a bit table of the frequent parts rules out.  The tables
have a fixed size and only ever let too much through.  Stripes of the most frequent words
are dealt out by what follows, so that no task holds all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.storage import Scratch
from riskloom.llm.text_arrays import LOWER, WIDE_SLICE_BYTES, Slice, mix, slices

LEAST = 10
TOP = 2000
#: A longer phrase with at least this share of the occurrences makes a shorter one redundant.
COVERED_PERCENT = 50
UNKNOWN_LANG = "und"
#: Words whose counts are merged before they leave a task.
CHUNK_WORDS = 1 << 21
#: Bits of the tables of frequent parts.
TABLE_BITS = 25
#: Words with more than this share of all occurrences are dealt out; there are at most 1000 of them.
HOT_SHARE = 0.001
HOT_SLOTS = 64

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_KINDS = ~_BREAKS
_KINDS[list(b" \t")] = False


def pair_number(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number for two neighbouring words, for the bit tables."""
    return mix(first * _ODD + second)


class Words:
    """The words of some texts in order: numbers, their bytes, and whether the next word continues the same piece."""

    def __init__(self, part: Slice, langs: np.ndarray, seed: int):
        # turning all bytes by the seed gives every word another hash
        turned = Slice(part.first, part.data + np.uint8(seed), part.starts)
        hashes, owner, self.begins = turned.words(np.roll(_KINDS, seed))
        self.numbers = mix(hashes ^ langs[owner + part.first])
        piece = np.cumsum(_BREAKS[part.data])[self.begins]
        self.goes_on = np.zeros(len(hashes), dtype=bool)
        self.goes_on[:-1] = (piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1])
        self.owner, self._part, self._text = owner + part.first, part, owner

    def texts(self, places: np.ndarray) -> pa.Array:
        """The words at some ascending places as strings."""
        data, begins = self._part.data, self.begins[places]
        gaps = np.concatenate((np.flatnonzero(~_KINDS[data]), [len(data)]))
        # words and what lies between them, by turns
        edges = np.empty(2 * len(places) + 1, dtype=np.int64)
        edges[0:-1:2], edges[-1] = begins, len(data)
        edges[1::2] = np.minimum(gaps[np.searchsorted(gaps, begins)], self._part.starts[self._text[places] + 1])
        whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), 2 * len(places), [None, pa.py_buffer(edges), pa.py_buffer(data)])
        return whole.take(pa.array(np.arange(0, 2 * len(places), 2))).cast(pa.large_string()).cast(pa.string())


def _lang_numbers(langs: pa.Array) -> np.ndarray:
    """A 64-bit number for the language of every row."""
    from xxhash import xxh64_intdigest

    known = pc.dictionary_encode(langs)
    numbers = np.array([xxh64_intdigest(x.encode()) for x in known.dictionary.to_pylist()], dtype=np.uint64)
    return numbers[known.indices.to_numpy()]


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANG)).alias("lang"))


def vocabulary(docs: DataFrame, seed: int) -> DataFrame:
    """``number``, ``lang``, ``word`` and how often each word occurs (``f``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = _lang_numbers(batch.column("lang"))
            for part in slices(batch.column("text"), LOWER, WIDE_SLICE_BYTES):
                words = Words(part, langs, seed)
                numbers, first, counts = np.unique(words.numbers, return_index=True, return_counts=True)
                order = np.argsort(first)
                numbers, first, counts = numbers[order], first[order], counts[order]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers.view(np.int64)), batch.column("lang").take(pa.array(words.owner[first])),
                     words.texts(first), pa.array(counts)], ["number", "lang", "word", "f"])

    found = _rows(docs).mapInArrow(count, "number long, lang string, word string, f long")
    return found.groupBy("number", "lang", "word").agg(F.sum("f").alias("f"))


def _bit_table(numbers: DataFrame) -> np.ndarray:
    """A table of 2**TABLE_BITS bits with a 1 for every ``number``; at most 2**(TABLE_BITS - 6) rows reach the driver."""
    places = numbers.selectExpr(f"shiftrightunsigned(number, {64 - TABLE_BITS}) AS place")
    rows = (places.groupBy(F.expr("shiftright(place, 6)").alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, CAST(place & 63 AS INT)))").alias("bits")).toPandas())
    table = np.zeros(1 << TABLE_BITS - 6, dtype=np.int64)
    table[rows["at"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64)
    return table


def _listed(table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which ``numbers`` a bit table has a 1 for."""
    place = (numbers >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return (table[place >> 6] >> (place & 63) & 1).astype(bool)


def _starts(columns: list[np.ndarray]) -> np.ndarray:
    """Which rows of sorted columns differ from the row before; the first one does."""
    return np.concatenate(([True], np.any([c[1:] != c[:-1] for c in columns], axis=0)))


def _stripe_rows(words: list[np.ndarray], hot: np.ndarray) -> pa.RecordBatch:
    """Stripes of some phrases; ``words`` holds the numbers of their first words, of their second ones and so on."""
    first, *rest = words
    whole = rest[0] if len(rest) == 1 else pair_number(*rest)
    slot = np.where(np.isin(first, hot), whole % np.uint64(HOT_SLOTS), np.uint64(0))
    order = np.lexsort((*rest[::-1], slot, first))
    first, slot, *rest = (x[order] for x in (first, slot, *rest))
    new = np.flatnonzero(_starts([first, slot, *rest]))
    counts = np.diff(np.concatenate((new, [len(order)])))
    first, slot, *rest = (x[new] for x in (first, slot, *rest))
    begins = np.flatnonzero(_starts([first, slot]))
    offsets = pa.array(np.concatenate((begins, [len(new)])), pa.int32())
    stripes = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int64))) for x in (*rest, counts)]
    return pa.RecordBatch.from_arrays([pa.array(first[begins].view(np.int64)), pa.array(slot[begins].astype(np.int32)), *stripes],
                                      ["w1", "slot", *_words(len(words))[1:], "counts"])


def _words(length: int) -> list[str]:
    return [f"w{i + 1}" for i in range(length)]


def _stripes(docs: DataFrame, length: int, seed: int, keep: Callable[[Words], np.ndarray], hot: np.ndarray) -> DataFrame:
    """Stripes of all phrases of ``length`` words, one row for each first word and chunk of text.

    ``keep`` marks the places where such a phrase may be frequent.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[list[np.ndarray]] = []
        size = 0
        for batch in batches:
            langs = _lang_numbers(batch.column("lang"))
            for part in slices(batch.column("text"), LOWER, WIDE_SLICE_BYTES):
                words = Words(part, langs, seed)
                places = np.flatnonzero(keep(words))
                waiting.append([words.numbers[places + i] for i in range(length)])
                size += len(places)
                if size >= CHUNK_WORDS:
                    yield _stripe_rows([np.concatenate(x) for x in zip(*waiting, strict=True)], hot)
                    waiting, size = [], 0
        if size:
            yield _stripe_rows([np.concatenate(x) for x in zip(*waiting, strict=True)], hot)

    lists = [f"{w} array<long>" for w in [*_words(length)[1:], "counts"]]
    return _rows(docs).mapInArrow(count, ", ".join(["w1 long, slot int", *lists]))


def merged(stripes: DataFrame, length: int, least: int) -> DataFrame:
    """Merge stripes of equal words element by element: one row for each phrase with ``least`` occurrences.

    Returns the numbers of its ``length`` words and ``a``, how often it occurs.
    """
    keys, names = ["w1", "slot"], _words(length)

    def add(table: pa.Table) -> pa.RecordBatch:
        lists = [table[c].combine_chunks() for c in (*names[1:], "counts")]
        *rest, counts = (x.flatten().to_numpy() for x in lists)
        columns = [np.repeat(table["w1"].to_numpy(), np.diff(lists[0].offsets.to_numpy())), *rest]
        order = np.lexsort(columns[::-1])
        columns = [c[order] for c in columns]
        new = np.flatnonzero(_starts(columns))
        total = np.add.reduceat(counts[order], new)
        often = total >= least
        return pa.RecordBatch.from_arrays([*[pa.array(c[new][often]) for c in columns], pa.array(total[often])], [*names, "a"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # the last stripe of a batch may go on in the next one
        for batch in batches:
            if not batch.num_rows:
                continue
            same = np.all([batch.column(k).to_numpy() == batch.column(k)[-1].as_py() for k in keys], axis=0)
            start = batch.num_rows - int(np.argmin(same[::-1])) if not same.all() else 0
            if start:
                yield add(pa.Table.from_batches([*waiting, batch.slice(0, start)]))
                waiting = []
            elif waiting and any(waiting[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
                yield add(pa.Table.from_batches(waiting))
                waiting = []
            waiting.append(batch.slice(start))
        if waiting:
            yield add(pa.Table.from_batches(waiting))

    schema = ", ".join([f"{k} long" for k in names] + ["a long"])
    return stripes.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merge, schema)


def _hot(words: DataFrame, total: int) -> np.ndarray:
    """Numbers of the at most 1 / HOT_SHARE words with more than that share of ``total``."""
    rows = words.where(F.col("f") > total * HOT_SHARE).select("number").toPandas()
    return rows["number"].to_numpy(dtype=np.int64).view(np.uint64)


def _score(a: str, left: str, right: str) -> str:
    exact = [f"CAST({x} AS DECIMAL(16, 0))" for x in (a, left, right)]
    return f"(CAST(1000000 AS DECIMAL(7, 0)) * ({exact[0]} * {exact[0]})) DIV ({exact[1]} * {exact[2]})"


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two and three words of every language, by how much more often they occur than their parts suggest.

    A-Z count as small letters.  Phrases don't reach across punctuation or line breaks.  A phrase with ``a``
    occurrences is cut into a first part with ``l`` and a rest with ``r`` occurrences; its score is
    1,000,000 a a / (l r) at the cut where that is lowest (the earlier of equal ones), rounded down.  Phrases that lie in a longer one
    with half of their occurrences are left out.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``; equal scores rank by ``a``, then by phrase.

    A null text is empty, a null ``lang`` is ``und``, repeated rows count each time, and an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    seed = 0
    while True:
        words = scratch.save(vocabulary(docs, seed), "vocabulary")
        if words.groupBy("number").count().where("count > 1").isEmpty():
            break
        seed += 1
    per_lang = words.groupBy("lang").agg(F.sum("f").alias("n"))
    total = words.agg(F.sum("f")).first()[0] or 0
    words = scratch.save(words.where(F.col("f") >= least), "frequent-words")
    context = docs.sparkSession.sparkContext
    known = context.broadcast(_bit_table(words))
    hot = _hot(words, total)

    def two(w: Words) -> np.ndarray:
        often = _listed(known.value, w.numbers)
        return w.goes_on & often & np.concatenate((often[1:], [False]))

    pairs = scratch.save(merged(_stripes(docs, 2, seed, two, hot), 2, least), "pairs")
    # the same number as pair_number gives, so that the table and the texts agree
    numbered = scratch.save(pairs.mapInArrow(_numbered, "number long"), "pair-numbers")
    known_pairs = context.broadcast(_bit_table(numbered))

    def three(w: Words) -> np.ndarray:
        often = np.zeros(len(w.numbers), dtype=bool)
        often[:-1] = w.goes_on[:-1] & _listed(known_pairs.value, pair_number(w.numbers[:-1], w.numbers[1:]))
        return often & np.concatenate((often[1:], [False]))

    triples = scratch.save(merged(_stripes(docs, 3, seed, three, hot), 3, least), "triples")

    # the most frequent phrase that begins with the same two words, and the one that ends with them
    longer = (triples.groupBy("w1", "w2").agg(F.max("a").alias("longer"))
              .unionByName(triples.groupBy(F.col("w2").alias("w1"), F.col("w3").alias("w2")).agg(F.max("a").alias("longer")))
              .groupBy("w1", "w2").agg(F.max("longer").alias("longer")))

    def word(place: int) -> DataFrame:
        return words.select(F.col("number").alias(f"w{place}"), F.col("word").alias(f"word{place}"), F.col("f").alias(f"f{place}"),
                            *(["lang"] if place == 1 else [])).hint("merge")  # grows with the corpus

    short = (pairs.join(longer.hint("merge"), ["w1", "w2"], "left").where(f"longer IS NULL OR 100 * longer < {COVERED_PERCENT} * a")
             .join(word(1), "w1").join(word(2), "w2")
             .selectExpr("lang", "concat_ws(' ', word1, word2) AS phrase", "a", "f1 AS l", "f2 AS r", f"{_score('a', 'f1', 'f2')} AS score"))
    head = pairs.withColumnRenamed("a", "head").hint("merge")
    tail = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("tail")).hint("merge")
    long = (triples.join(head, ["w1", "w2"]).join(tail, ["w2", "w3"]).join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
            .selectExpr("*", f"{_score('a', 'f1', 'tail')} AS s1", f"{_score('a', 'head', 'f3')} AS s2")
            .selectExpr("lang", "concat_ws(' ', word1, word2, word3) AS phrase", "a", "if(s1 <= s2, f1, head) AS l",
                        "if(s1 <= s2, tail, f3) AS r", "least(s1, s2) AS score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = short.unionByName(long).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(per_lang, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, second = (batch.column(c).to_numpy().view(np.uint64) for c in ("w1", "w2"))
        yield pa.RecordBatch.from_arrays([pa.array(pair_number(first, second).view(np.int64))], ["number"])
