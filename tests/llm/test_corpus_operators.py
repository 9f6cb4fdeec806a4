"""Corpus operators against brute-force versions, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import (
    block_naming,
    encoding,
    hilbert_search,
    license_scan,
    mixing,
    packing,
    parity_join,
    repeated_spans,
    token_archive,
    toxicity,
    url_reputation,
)

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, set_id string, label int"


def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: chains of near copies, copies that differ in white space, shared stretches, odd rows."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    out: list[tuple[int | None, str | None]] = []
    for size in (3, 8, 12, 14, 25, 40, 80, 80):
        text = [rng.choice(words) for _ in range(size)]
        for _ in range(10):
            out.append((len(out), " ".join(text)))
            text = list(text)
            text[rng.randrange(len(text))] = rng.choice(words)
    base = ["".join(rng.choice("ab é") for _ in range(400)) for _ in range(6)]
    for _ in range(60):
        parts = [(rng.choice(base), rng.randint(0, 300), rng.choice([60, 98, 99, 100, 101, 200])) for _ in range(3)]
        out.append((len(out), rng.choice(["", "x"]).join(b[a:a + n] for b, a, n in parts)))
    n = len(out)
    return out + [(n, None), (n + 1, ""), (n + 2, " \n"), (n + 3, "One two"), (n + 4, "one  TWO\n"), (n + 5, "a" * 500),
                  (n + 6, "ab" * 90), (n + 7, "a" * 99), (n + 8, "long text " * 20_000), (n + 9, "MIT License, gnu GENERAL public license"),
                  (n + 10, "one <|endoftext|> two<|startoftext|>\n three")]


@pytest.fixture(scope="module")
def rows():
    return texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    full = [(i, t, "en" if i % 3 else None, None, len(t or ""), "x", None, 1) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def odd(spark):
    """Rows with nulls everywhere and rows that repeat."""
    nothing = (None,) * 8
    same = (7, "the same text again and again " * 9, "en", "s", 1, "r", "q", 2)
    return spark.createDataFrame([nothing, nothing, same, same, (7, "another text", None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded(tokenizer_file: str, rows) -> dict[int, np.ndarray]:
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(tokenizer_file)
    return {i: np.array([*known.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in rows}


def test_archive_gives_back_every_document(spark, docs, odd, rows, tokenizer, tmp_path):
    token_archive.write_archive(docs, str(tmp_path / "ids"), tokenizer, 2, bytes_per_shard=4_000)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_archive.read_archive(spark, str(tmp_path / "ids")).collect()}
    start, expected = 0, {}
    for i, ids in sorted(encoded(tokenizer, rows).items()):
        expected[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert got == expected
    token_archive.write_archive(odd, str(tmp_path / "odd"), tokenizer, 2)
    assert token_archive.read_archive(spark, str(tmp_path / "odd")).count() == 5


def test_archive_encodes_in_tasks_that_do_nothing_else(docs, tokenizer, tmp_path, monkeypatch):
    save, plans = token_archive.Scratch.save, []

    def watched(scratch, df, name="step"):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return save(scratch, df, name)

    monkeypatch.setattr(token_archive.Scratch, "save", watched)
    token_archive.write_archive(docs.select("doc_id", "text"), str(tmp_path / "ids"), tokenizer, 2)
    assert [p.count("MapInArrow") for p in plans] == [1]
    assert "RepartitionByExpression" not in plans[0].split("MapInArrow")[0] and "Sort" not in plans[0]


def test_packing_keeps_every_token_without_gaps(docs, odd, rows, tokenizer):
    places, found = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, tokenizer, 2, 64).collect():
        places[r.sequence_id].append((r.offset, r.length))
        found[r.doc_id].append((r.start, r.length, r.ids_crc32))
    ids = encoded(tokenizer, rows)
    for i, pieces in found.items():
        pieces.sort()
        assert [p[0] for p in pieces] == np.cumsum([0, *(p[1] for p in pieces[:-1])]).tolist()
        assert all(zlib.crc32(ids[i][s:s + n].tobytes()) == crc for s, n, crc in pieces) and sum(p[1] for p in pieces) == len(ids[i])
    assert set(found) == set(ids)
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) <= 1.05 * sum(map(len, ids.values())) / 64 + 1
    assert packing.pack(odd, tokenizer, 2, 64).count() >= 5


def test_equal_texts_form_groups(docs, odd, rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    assert {r[0]: tuple(r)[1:] for r in block_naming.duplicate_groups(docs, block_bytes=16).collect()} == expected
    assert sum(r.kept for r in block_naming.duplicate_groups(odd).collect()) == 3
    left = block_naming.drop_duplicates(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {i for i, x in expected.items() if x[2]}


def components(rows, size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets, holders = {}, defaultdict(list)
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(SMALL))
        sets[i] = {tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sorted(sets):
        shared = Counter(j for s in sets[i] for j in holders[s])
        for j, n in shared.items():
            if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
        for s in sets[i]:
            holders[s].append(i)
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_brute_force(docs, odd, rows, size, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in parity_join.similar_documents(docs, size, percent).collect()}
    assert got == components(rows, size, percent)
    assert parity_join.similar_documents(odd, size, percent).count() == 5


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(1)
    for size in (10, 40, 300):
        one = np.sort(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        other = np.sort(np.concatenate((one[size // 20:], rng.integers(0, 1 << 63, size // 20, dtype=np.uint64))))
        keys, owner = parity_join.cell_keys(np.concatenate((one, other)), np.array([size, size]), 90)
        assert set(keys[owner == 0]) & set(keys[owner == 1])
        a, b = parity_join.coarse_sketches(np.concatenate((one, other)), np.array([size, size])).view(np.uint64)
        assert np.bitwise_count(a ^ b).sum() <= len(set(one.tolist()) ^ set(other.tolist()))


def test_a_large_group_alone_in_its_partition_is_compared(spark):
    rng = np.random.default_rng(2)
    sets = [np.sort(rng.integers(0, 1 << 63, 200, dtype=np.uint64)) for _ in range(2 * parity_join.FEW)]
    sets[7] = np.sort(np.concatenate((sets[3][1:], sets[7][:1])))
    sketches = parity_join.coarse_sketches(np.concatenate(sets), np.full(len(sets), 200))
    members = spark.createDataFrame([(1, i, i, 200, x.tolist(), len(sets)) for i, x in enumerate(sketches)],
                                    "cell long, set_id long, component long, n_shingles long, sketch array<long>, members long")
    assert [tuple(r) for r in parity_join._close_pairs(members, 90).collect()] == [(7, 3)]


def test_repeated_spans_match_brute_force(docs, odd, rows):
    seen, expected = set(), {}
    for i, t in sorted(rows):
        data = (t or "").encode()
        covered = np.zeros(len(data), dtype=bool)
        for x in range(len(data) - 99):
            if data[x:x + 100] in seen:
                covered[x:x + 100] = True
            seen.add(data[x:x + 100])
        expected[i] = (len(data), int(covered.sum()), bytes(np.frombuffer(data, np.uint8)[~covered]))
    got = {r.doc_id: (r.n_bytes, sum(r.sizes), bytes(r.kept)) for r in repeated_spans.remove_repeats(docs).collect()}
    assert got == expected
    assert repeated_spans.remove_repeats(odd).count() == 5


def test_licence_phrases_are_found_word_for_word(docs, odd, rows):
    phrases = {"gnu general public license": "gpl", "mit license": "mit", "w1 w2": "pair"}
    expected = {}
    for i, t in rows:
        w = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(SMALL))
        hits = [(j, label) for p, label in phrases.items() for j in range(len(w)) if w[j:j + len(p.split())] == p.split()]
        at = [j for j, _ in hits]
        expected[i] = (len(w), len(hits), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in hits})))
    assert {r[0]: tuple(r)[1:6] for r in license_scan.licences(docs, phrases).collect()} == expected
    assert license_scan.licences(odd, phrases).count() == 5


def test_a_changed_notice_is_still_found(spark):
    notice = license_scan.NOTICES["mit"].split()
    changed = " ".join(["before", *notice[:9], "kindly", *notice[9:15], *notice[16:]])
    found = license_scan.licences(spark.createDataFrame([(1, changed), (2, "free of charge to any person")], "doc_id long, text string"), {"mit license": "mit"})
    assert {r.doc_id: r.labels for r in found.collect()} == {1: "mit", 2: ""}


def test_nearest_vectors_reach_the_promised_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1200, 16)) * rng.uniform(0.5, 2, (1200, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (None, [1.0] * 16), (5060, [None] * 16)]
    found = hilbert_search.nearest(spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>"), 20, 10).collect()
    got = defaultdict(set)
    for r in found:
        got[r.query_id].add(r.vec_id)
        assert r.score == pytest.approx(float(vectors[r.query_id] @ vectors[r.vec_id]), abs=1e-12)
    hits = 0
    for q in range(0, 1200, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(got[q] & set(np.argsort(-scores)[:10].tolist()))
    assert set(got) == set(range(0, 1200, 20)) and hits >= 0.9 * 600


def recall(spark, vectors: np.ndarray, count: int) -> float:
    """The share of the exact answers, ties by smaller id, that the search finds for every twentieth vector."""
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in hilbert_search.nearest(rows, 20, count).collect()}
    asked, ids = range(0, len(vectors), 20), np.arange(len(vectors))
    best = {q: np.lexsort((ids, -np.einsum("ij,j->i", vectors, vectors[q]))) for q in asked}
    exact = {(q, int(i)) for q in asked for i in best[q][best[q] != q][:count]}
    return len(got & exact) / len(exact)


def test_one_long_vector_does_not_hide_the_others(spark):
    vectors = np.random.default_rng(5).normal(size=(2000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[7] *= 1000
    assert recall(spark, vectors, 20) >= 0.9


def test_copies_of_one_vector_are_found_by_smallest_id(spark):
    vectors = np.random.default_rng(6).normal(size=(2000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[::2] = vectors[0]
    assert recall(spark, vectors, 20) >= 0.9


def test_small_tables_are_searched_whole(spark):
    for rows in (5, 12, 20):
        assert recall(spark, np.random.default_rng(rows).normal(size=(rows, 8)), 20) == 1


def test_rules_come_before_reputation(spark):
    rules = [url_reputation.Rule("allow", "org", "/"), url_reputation.Rule("block", "bad.org", "/x")]
    urls = ["http://a.BAD.org/xy?q", "http://bad.org/y", "http://notbad.org/x", "ftp://org", None, "no url", "http://a.net/x#y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge(pages, rules).collect()}
    assert got[0] == ("a.bad.org", "/xy", "bad.org/x", "block") and got[1] == ("bad.org", "/y", "org/", "allow")
    assert got[2][2:] == ("org/", "allow") and got[3][:3] == ("org", "", None) and got[4][:3] == got[5][:3] == ("", "", None)
    assert got[6][:3] == ("a.net", "/x", None)


def test_a_host_of_blocked_pages_is_blocked(spark):
    rows = [(i, f"bad{i % 2}.com", False) for i in range(60)] + [(i, f"good{i % 9}.com", True) for i in range(90)] + [(0, "new.com", None)]
    found = {r.host: r for r in url_reputation.host_reputation(spark.createDataFrame(rows, "n long, host string, good boolean")).collect()}
    assert found["bad0.com"].mean + 1.64 * found["bad0.com"].deviation < 0.5 < found["new.com"].mean < found["good0.com"].mean


def test_toxic_texts_are_told_apart_on_held_out_labels(spark, data_root, odd):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    net = toxicity.fit(docs, labels)
    found = toxicity.score_texts(docs, net).where("held_out").join(labels, "doc_id").select("predicted", "toxic").toPandas()
    hits = int((found.predicted & found.toxic).sum())
    assert 2 * hits / int(found.predicted.sum() + found.toxic.sum()) > 0.85
    assert toxicity.score_texts(odd, net).where("score between 0 and 1").count() == 5
    assert toxicity.drop_toxic(odd, net).columns == odd.columns


def test_training_for_a_mix_takes_little_memory_for_each_word():
    rng = np.random.default_rng(5)
    words = [rng.integers(0, 1 << mixing.BITS, n).astype(np.int32) for n in rng.integers(0, 1_000, 1_000)]
    tracemalloc.start()
    try:
        weights = mixing.train(words, rng.integers(0, 2, len(words)), 2)
        assert tracemalloc.get_traced_memory()[1] < 40 * sum(map(len, words))
    finally:
        tracemalloc.stop()
    assert weights.any()


def test_mixing_moves_the_tokens_towards_their_targets(spark, data_root, odd):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    rates = mixing.mixing_rates(docs, labels, 1 - F.col("quality"), [0.95, 0.05])
    r = rates.agg(F.sum("n_tokens").alias("all"), F.expr("sum(n_tokens * posteriors[1])").alias("before"),
                  F.expr("sum(rate * n_tokens * posteriors[1])").alias("after"), F.min("rate").alias("least")).first()
    assert r.least >= 0 and abs(r.after / r.all - 0.05) < abs(r.before / r.all - 0.05) / 2
    assert mixing.mix(odd, labels, 1 - F.col("quality"), [0.5, 0.5]).columns == odd.columns


def test_empty_tables_give_empty_results(spark, docs, tokenizer):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert packing.pack(none, tokenizer, 2, 64).count() == 0
    assert block_naming.duplicate_groups(none).count() == 0
    assert parity_join.similar_documents(none).count() == 0
    assert repeated_spans.remove_repeats(none).count() == 0
    assert license_scan.licences(none, {"mit license": "mit"}).count() == 0
    assert toxicity.score_texts(none, toxicity.fit(none, labels)).count() == 0
    assert mixing.mixing_rates(none, labels, F.col("quality"), [1.0, 1.0]).count() == 0
    assert url_reputation.judge(spark.createDataFrame([], "page_id long, url string"), []).count() == 0
    assert hilbert_search.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), 20, 5).count() == 0


def test_long_near_copies_stay_linked(spark):
    words = [f"w{i}" for i in range(3_000)]
    changed = ["new" if i % 300 == 0 else word for i, word in enumerate(words)]
    half = words[:1_500] + [f"v{i}" for i in range(1_500)]
    rows = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(half))], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in parity_join.similar_documents(rows).collect()}
    assert found == {1: 1, 2: 1, 3: 3}


def test_plain_words_are_encoded_without_anything_between_them(monkeypatch):
    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known, sent = encoding.Encoder(name), []
    ids = known._ids
    monkeypatch.setattr(known, "_ids", lambda texts: sent.extend(texts) or ids(texts))
    plain = "start of Some plain words, each of them once. Größe été"
    # made up: one letter that two runs come from once it is small, signs, digits and a word in two scripts
    odd = "start İstanbul x.y 10 a0b don't ... wörtß, λόγοςabc! ǅ. 语言。"
    found = known.encode([plain])
    assert sum(map(len, sent)) <= len(plain)
    found += known.encode([odd])
    library = known._tokenizer
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [library.encode(t, add_special_tokens=False).ids for t in (plain, odd)]


def test_an_encoder_hands_back_the_memory_of_its_batches(tokenizer):
    def resident() -> int:
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    column = pa.array(["some plain words, again and again " * 1_000] * 400)
    known, pool = encoding.Encoder(tokenizer), pa.default_memory_pool()
    pool.release_unused()
    assert sum(1 for _ in known.batches(column)) == 400
    kept = resident()
    pool.release_unused()
    assert kept - resident() < 8 << 20


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_a_word_goes_to_the_tokenizer_once_whatever_stop_follows(monkeypatch, vocabulary):
    known, sent = encoding.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)), []
    ids, tokenize = known._ids, known._tokenize
    monkeypatch.setattr(known, "_ids", lambda texts: sent.extend(texts) or ids(texts))
    monkeypatch.setattr(known, "_tokenize", lambda word: sent.append(word) or tokenize(word))
    plain = "One word, another word. Größe!\nÉté word? another"
    # made up: signs, digits, line breaks, white space and letters that change with their neighbours
    odd = ["", " ", "word", "\nword.", "a\n\nb", "a  b", "x.y 10 a0b don't ... we're", "ΟΔΟΣ, İstanbul été. µm ªº", "a\tb c \n d", "語 word\n"]
    found = known.encode([plain])
    assert len(sent) == len(("One", "word", "another", "Größe", "Été"))
    found += known.encode(odd)
    library = known._tokenizer
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [library.encode(t, add_special_tokens=False).ids for t in [plain, *odd]]
    assert list(known.batches(pa.array([None, "word", None]))) == known.encode(["", "word", ""])
