"""Fingerprints, phrases and conversation tries against brute-force versions, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from riskloom.llm import phrase_stripes, prefix_trie, simhash_index

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Extra columns carry the names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bits string, component int, number string, w1 int"


def made_up_texts() -> list[tuple]:
    """Copies with a few changed words, frequent pairs and triples, punctuation of all kinds, odd rows."""
    rng = random.Random(11)
    words = ["New", "york", "new", "CITY", "the", "of", "ééé", "é", "a-b", "x"] + [f"w{i}" for i in range(30)]
    out: list[tuple] = []
    for size in (1, 3, 5, 40, 200):
        text = [rng.choice(words) for _ in range(size)]
        for _ in range(12):
            out.append((len(out) * 3 + 5, rng.choice([" ", "\t", "  "]).join(text), rng.choice(["en", "de", None])))
            text = list(text)
            text[rng.randrange(size)] = rng.choice(words)
    for i in range(60):
        out.append((1000 + i, rng.choice([", ", ".\n", " ", "\x0b"]).join(["new york city", "of the w1", "New York", f"w{i}"]), "und" if i % 2 else None))
    odd = [None, "", " \n", "One", "one", "long text " * 20_000, "a\x00b c d e"]
    return [*out, *[(2000 + i, t, "en") for i, t in enumerate(odd)], *out[:3]]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, None, 0, "x", 1, "y", 2) for i, t, lang in rows], SCHEMA)


@pytest.fixture
def many_partitions(spark):
    """Keeps small tables in several partitions, so that groups and tries cross their borders."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def fingerprint(text: str | None, size: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(SMALL))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    counts = Counter(b for s in shingles for h in [xxhash.xxh64_intdigest(s.encode(), 42)] for b in range(64) if h >> b & 1)
    return sum(1 << b for b, n in counts.items() if 2 * n > len(shingles))


def linked(bits: list[int], distance: int) -> list[int]:
    """For each fingerprint the position of the first one that links reach."""
    group = list(range(len(bits)))
    for i, x in enumerate(bits):
        for j in range(i):
            if (x ^ bits[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("distance,block", [(4, 4096), (4, 8), (0, 4096), (7, 4096)])
def test_fingerprint_components_equal_brute_force(many_partitions, monkeypatch, docs, rows, distance, block):
    monkeypatch.setattr(simhash_index, "BLOCK", block)
    monkeypatch.setattr(simhash_index, "FEW", min(block // 2, 32))
    ordered = sorted(rows, key=lambda r: r[0])
    bits = [fingerprint(t, 4) for _, t, _ in ordered]
    want = [(ordered[i][0], f"{bits[i]:016x}", ordered[g][0]) for i, g in enumerate(linked(bits, distance))]
    got = [tuple(r) for r in simhash_index.near_duplicates(docs, distance=distance).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("distance", [1, 3, 4, 6])
def test_every_close_pair_meets_in_a_segment(distance):
    rng = random.Random(distance)
    for count in range(max(1, distance // 2), distance + 2):
        parts = simhash_index.segments(count, distance)
        for _ in range(300):
            change = sum(1 << b for b in rng.sample(range(64), distance))
            assert any((change >> a & (1 << b - a) - 1).bit_count() <= radius for a, b, radius in parts)


def phrases(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    total: Counter = Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, n in counts.items():
        candidates = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items()):
                continue
            score, cut = min((1_000_000 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), n[p[:cut]], n[p[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("least,top,chunk,hot", [(10, 2000, 1 << 21, 0.001), (2, 7, 50, 0.02)])
def test_phrases_equal_brute_force(many_partitions, monkeypatch, docs, rows, least, top, chunk, hot):
    monkeypatch.setattr(phrase_stripes, "CHUNK_WORDS", chunk)
    monkeypatch.setattr(phrase_stripes, "HOT_SHARE", hot)
    got = [tuple(r) for r in phrase_stripes.collocations(docs, least, top).collect()]
    assert got and sorted(got) == phrases(rows, least, top)


def test_words_get_other_numbers_with_another_seed(docs):
    one, other = (phrase_stripes.vocabulary(docs, seed) for seed in (0, 3))
    assert sorted(one.select("lang", "word", "f").collect()) == sorted(other.select("lang", "word", "f").collect())
    assert one.join(other, ["lang", "word", "number"]).isEmpty()


def made_up_turns() -> list[tuple]:
    """Made-up chat turns: shared beginnings of many depths, copies, empty turns, null fields."""
    rng = random.Random(5)
    out: list[tuple] = []
    for conv in range(120):
        for turn in range(rng.randint(1, 7)):
            out.append((conv * 7, turn, "user" if turn % 2 == 0 else "assistant", rng.choice(["hi", "hi", "hi", "é", ""])))
    out += [(5000 + i, t, "user", "the same") for i in range(40) for t in range(3)]
    return [*out, (6000, None, "system", "first"), (6000, 0, None, None), (6001, 0, "us", "erx"), (6002, 0, "user", "x"), (6000, 0, None, None)]


def trie(turns: dict[int, list[tuple]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, found in turns.items():
        for depth in range(len(found) + 1):
            members[tuple(found[:depth])].append(conv)
    below, leaves, saved, out = defaultdict(list), {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        if node:
            below[node[:-1]].append(node)
        leaves[node] = sum(leaves[x] for x in below[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[x] for x in below[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(turns[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else -1, len(members[node]), len(below[node]),
                    leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("ids_in_chunk", [10_000, 3])
def test_trie_equals_brute_force(spark, many_partitions, ids_in_chunk, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_IN_CHUNK", ids_in_chunk)
    rows = made_up_turns()
    turns = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns[conv].append((role or "", text or ""))
    turns[9999] = []
    listed = prefix_trie.turn_lists(spark.createDataFrame([*rows, (None, 0, "user", "lost")], "conv_id long, turn int, role string, text string"))
    listed = listed.unionByName(listed.limit(1).select(F.lit(9999).cast("long").alias("conv_id"), F.slice("turns", 1, 0).alias("turns")))
    got = prefix_trie.prefix_trie(listed).na.fill(-1).collect()
    assert sorted(tuple(r) for r in got) == trie(turns)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert simhash_index.near_duplicates(none).isEmpty()
    assert phrase_stripes.collocations(none).isEmpty()
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(prefix_trie.turn_lists(turns)).isEmpty()


def test_there_are_no_more_stripes_than_words(spark):
    rng = random.Random(5)
    text = " ".join(rng.choice("abcdefghijklmnop") for _ in range(5000))
    docs = spark.createDataFrame([(text, "en")], "text string, lang string").coalesce(1)
    for length in (2, 3):
        stripes = phrase_stripes._stripes(docs, length, 0, lambda w, n=length: np.arange(len(w.numbers)) <= len(w.numbers) - n, np.zeros(0, np.uint64))
        assert stripes.count() == 16
        assert phrase_stripes.merged(stripes, length, 1).agg({"a": "sum"}).first()[0] == 5001 - length
