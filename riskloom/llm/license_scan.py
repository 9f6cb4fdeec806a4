"""Finding licence texts and licence names in documents by diagonal voting.

All runs of two neighbouring words of every document are looked up among those of the
templates.  A hit at word i of a document and word j of a template votes for the diagonal
i - j, the place where the template would begin.  A copied passage gathers its votes on one
diagonal, or on neighbouring ones where words were added or left out; scattered common word
pairs do not.  Neighbouring diagonals are merged, and a span counts if enough of its
template's word pairs were really found there, each at most once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.storage import Scratch
from riskloom.llm.text_arrays import LETTERS, LOWER, shingles, slices

GRAM = 2
SLACK = 3
LEAST_SHARE = 0.7
BROADCAST_GRAMS = 200_000

#: Short notices and the opening grants of common licences, by label.
NOTICES = {
    "apache": "licensed under the apache license version 2.0",
    "apache-notice": "licensed under the apache license version 2.0 the license you may not use this file except in "
                     "compliance with the license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that "
           "the following conditions are met",
    "cc-by": "this work is licensed under a creative commons attribution 4.0 international license",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
           "public license as published by the free software foundation",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files",
}


def _grams(texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
    """Hashes of all word pairs of every text in order, and its number of words."""
    grams, sizes, words = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
    for part in slices(texts, LOWER):
        hashes, owner, _ = part.words(LETTERS)
        count = np.bincount(owner, minlength=part.rows)
        found, _ = shingles(hashes, owner, GRAM, part.rows)
        grams.append(found[:int(np.maximum(count - GRAM + 1, 0).sum())].view(np.int64))
        sizes.append(np.maximum(count - GRAM + 1, 0))
        words.append(count)
    offsets = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(grams))), pa.array(np.concatenate(words))


class _Template(NamedTuple):
    number: int
    label: str
    is_phrase: bool
    size: int


def _templates(phrases: Mapping[str, str], notices: Mapping[str, str]) -> tuple[list[_Template], list[tuple[int, int, int]]]:
    """The templates, and (hash, template, place) of all their word pairs."""
    known, grams = [], []
    for text, label, is_phrase in [*((p, x, True) for p, x in phrases.items()), *((n, x, False) for x, n in notices.items())]:
        found = _grams(pa.array([text]))[0][0].as_py()
        if not found:
            raise ValueError(f"a template needs {GRAM} words at least: {text!r}")
        grams += [(gram, len(known), at) for at, gram in enumerate(found)]
        known.append(_Template(len(known), label, is_phrase, len(found)))
    return known, grams


def scan(docs: DataFrame, phrases: Mapping[str, str], notices: Mapping[str, str] = NOTICES,
         least_share: float = LEAST_SHARE, slack: int = SLACK) -> tuple[DataFrame, DataFrame]:
    """Look for ``phrases`` (text to label), which must stand word for word, and ``notices`` (label to text).

    Returns two tables.  The first has every row of ``docs``: ``row``, ``doc_id``, ``n_words``.
    The second has the spans found: ``row``, ``doc_id``, ``label``, ``is_phrase``, ``first_word``
    (where the template begins), ``last_word`` (where its last pair was found) and ``share``
    of the template found.  Null and empty texts have no words and no spans; repeated rows are rows of their own.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, words = _grams(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), words, grams],
                                             ["row", "doc_id", "n_words", "grams"])

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    pairs = (texts.mapInArrow(hashed, "row long, doc_id long, n_words long, grams array<long>")
             .select("row", "doc_id", "n_words", F.posexplode_outer("grams").alias("place", "gram")))
    templates, grams = _templates(phrases, notices)
    lookup = docs.sparkSession.createDataFrame(grams, "gram long, template int, at int")
    if len(grams) <= BROADCAST_GRAMS:
        lookup = F.broadcast(lookup)
    # a text's pairs that are in no template fold into one row before the shuffle
    hits = (pairs.join(lookup, "gram", "left")
            .groupBy("row", "doc_id", "n_words", "template", "at", (F.col("place") - F.col("at")).alias("diagonal")).count())
    hits = Scratch(docs.sparkSession, "licences").save(hits.drop("count"), "hits")
    rows = hits.select("row", "doc_id", "n_words").distinct()
    names = F.create_map(*[F.lit(x) for t in templates for x in (t.number, F.struct(*[F.lit(x).alias(k) for k, x in t._asdict().items()]))])
    votes = (hits.where("template is not null").groupBy("row", "doc_id", "template", "diagonal")
             .agg(F.collect_list("at").alias("found"), (F.max("at") + F.col("diagonal")).alias("last"))
             .withColumn("about", names[F.col("template")])
             .select("row", "doc_id", "template", "diagonal", "found", "last", F.col("about.label").alias("label"),
                     F.col("about.is_phrase").alias("is_phrase"), F.col("about.size").alias("template_grams")))
    exact = (votes.where(F.col("is_phrase") & (F.size("found") == F.col("template_grams")))
             .select("row", "doc_id", "label", "is_phrase", F.col("diagonal").cast("long").alias("first_word"),
                     (F.col("last") + GRAM - 1).cast("long").alias("last_word"), F.lit(1.0).alias("share")))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > slack
    spans = (votes.where(~F.col("is_phrase")).withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
             .withColumn("span", F.sum("apart").over(along))
             .groupBy("row", "doc_id", "template", "label", "is_phrase", "span", "template_grams")
             .agg(F.min("diagonal").alias("first"), F.max("last").alias("last"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("pairs"))
             .withColumn("share", F.col("pairs") / F.col("template_grams")).where(F.col("share") >= least_share)
             .select("row", "doc_id", "label", "is_phrase", F.greatest("first", F.lit(0)).cast("long").alias("first_word"),
                     (F.col("last") + GRAM - 1).cast("long").alias("last_word"), "share"))
    return rows, exact.unionByName(spans)


def licences(docs: DataFrame, phrases: Mapping[str, str], notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """One row per row of ``docs`` with the licences named or quoted in it.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places where a phrase stands), ``first_word`` and
    ``last_word`` (their smallest and largest start), ``base_labels`` (from phrases alone),
    ``labels`` (notices too) and ``score`` (the largest share of a template found).
    """
    rows, spans = scan(docs, phrases, notices)
    base = F.when(F.col("is_phrase"), F.col("first_word"))
    found = spans.groupBy(F.col("row").alias("_row")).agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        F.collect_set(F.when(F.col("is_phrase"), F.col("label"))).alias("base"), F.collect_set("label").alias("all"),
        F.max("share").alias("share"))

    def joined(labels: str):
        return F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit(""))

    return rows.join(found, F.col("row") == F.col("_row"), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        joined("base").alias("base_labels"), joined("all").alias("labels"), F.coalesce("share", F.lit(0.0)).alias("score"))
