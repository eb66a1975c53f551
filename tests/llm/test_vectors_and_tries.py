"""Vector codes, the prefix trie and the quality classifier against brute force or held-out rows, all made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.llm import prefix_trie, text_quality, vector_codes


@pytest.mark.parametrize("bits", [6, 20, 40])
def test_limbs_give_exact_products(bits):
    rng = np.random.default_rng(bits)
    a, b = rng.integers(-(1 << bits), 1 << bits, (40, 5)), rng.integers(-(1 << min(bits, 18)), 1 << min(bits, 18), (30, 5))
    want = [[sum(int(x) * int(y) for x, y in zip(r, s, strict=True)) for s in b] for r in a]
    assert vector_codes.exact_products(a, b).tolist() == want
    # With few exact bits even small numbers need several limbs.
    assert vector_codes.exact_products(a, b, exact_bits=21).tolist() == want
    assert all(np.array_equal(sum(x.astype(np.int64) << (9 * i) for i, x in enumerate(vector_codes.limbs(m, 9))), m) for m in (a, b))


def quantised(rows, parts, entries, rounds):
    """Codes, errors and codebooks by plain loops."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = [[v[p * size : (p + 1) * size] for p in range(parts)] for _, v in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def near(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = defaultdict(list)
            for c in cut:
                groups[near(c[p], books[p])[1]].append(c[p])
            for k, found in groups.items():
                books[p][k] = [sum(x) // len(found) for x in zip(*found, strict=True)]
    best = [[near(c[p], books[p]) for p in range(parts)] for c in cut]
    return [(i, "".join(f"{k:02x}" for _, k in b), sum(d for d, _ in b)) for (i, _), b in zip(kept, best, strict=True)], books


def test_codes_equal_plain_loops(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, 0.25, rng.uniform(-2, 2)]) for _ in range(8)]) for i in range(90)]
    rows += [(200 + i, rows[i][1]) for i in range(20)]  # repeated vectors
    rows += [(-1, None), (-2, [0.1] * 7 + [None]), (-3, [float("nan")] + [0.0] * 7), (-4, [float("inf")] + [0.0] * 7)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, code string").repartition(3)
    books = vector_codes.fit_codebooks(df, entries=16)
    codes, want = quantised(rows, 4, 16, 4)
    assert [b.tolist() for b in books.books] == want
    assert sorted(tuple(r) for r in vector_codes.encode_vectors(df, books, ["vec_id"]).collect()) == codes
    assert len(books.decode(codes[0][1])) == 8
    few = vector_codes.fit_codebooks(df.filter("vec_id in (5, 6)"))
    assert {r["error"] for r in vector_codes.encode_vectors(df.filter("vec_id in (5, 6)"), few, ["vec_id"]).collect()} == {0}
    none = df.filter("vec_id < 0")
    assert vector_codes.encode_vectors(none, vector_codes.fit_codebooks(none), ["vec_id"]).count() == 0


def test_the_queue_gives_items_in_order_however_little_it_holds():
    rng = random.Random(4)
    queue, plain = prefix_trie.SpillingQueue(limit=7), []
    for _ in range(3000):
        if plain and rng.random() < 0.45:
            assert queue.first() == plain[0] and queue.pop() == heapq.heappop(plain)
        else:
            item = (rng.randint(0, 50), str(rng.randint(0, 9)))
            queue.push(item)
            heapq.heappush(plain, item)
    assert queue.spills > 50 and [queue.pop() for _ in range(len(plain))] == sorted(plain) and queue.first() is None


def plain_trie(convs):
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for n in members:
        if n:
            children[n[:-1]].append(n)
    totals, rows = {}, []
    for n in sorted(members, key=len, reverse=True):
        below = [totals[k] for k in children[n]]
        own = (len(members[n]) - 1) * len(n[-1][1]) if n else 0
        totals[n] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + own)
        ends = ",".join(map(str, sorted(c for c in members[n] if len(convs[c]) == len(n))))
        parent = min(members[n[:-1]]) if n else None
        rows.append((min(members[n]), len(n), parent, len(members[n]), len(children[n]), *totals[n], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("ranges", [1, 40])
def test_the_trie_equals_a_plain_one(spark, monkeypatch, ranges):
    monkeypatch.setattr(prefix_trie, "CHUNK", 10)
    rng = random.Random(ranges)
    convs = {c: [(rng.choice(["user", ""]), rng.choice(["", "a", "é😀"])) for _ in range(rng.choice([0, 1, 3, 6, 25]))] for c in range(150)}
    for c in range(150, 230):  # a long conversation that very many repeat
        convs[c] = convs[7] = [("user", "a")] * 12
    rows = [(c, t, r or None, x or None) for c, turns in convs.items() for t, (r, x) in enumerate(turns)] + [(None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("turn", F.expr("nullif(turn, 0)"))
    ids = spark.createDataFrame([(c,) for c in [*convs, 3]], "conv_id int")
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for k, v in zip(old, (str(ranges), "false"), strict=True):
            spark.conf.set(k, v)
        got = prefix_trie.prefix_trie(turns.repartition(3), ids).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert sorted(map(tuple, got), key=repr) == plain_trie(convs)


def test_no_conversations_make_no_trie(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_quality_is_learned_for_words_never_seen(spark):
    rng = random.Random(5)

    def word():
        return "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))

    def text(good):
        words = [word() for _ in range(rng.randint(20, 60))]
        if not good:
            words = rng.choice([lambda: [w + "$$" for w in words], lambda: [w.upper() for w in words], lambda: [w for w in words for _ in range(6)]])()
        return " ".join(words)

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, "a b", "x"), (900, None, "x"), (901, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (901, None)], "doc_id long, quality int")
    held_out = text_quality.held_out()
    model = text_quality.train(docs, labels.filter(~held_out))
    scored = text_quality.score_documents(docs.withColumn("held_out", held_out), model, ["doc_id", "held_out"]).collect()
    quality = {i: q for i, _, q in rows}
    tested = [r["predicted"] == quality[r["doc_id"]] for r in scored if r["held_out"] and r["doc_id"] in quality]
    assert len(scored) == len(rows) + 3 and len(tested) > 150 and sum(tested) > 0.95 * len(tested)
    assert len({r["score"] for r in scored if r["doc_id"] in (900, 901)}) == 1 and all(0 <= r["score"] <= 1 for r in scored)
    untrained = text_quality.train(docs, labels.limit(0))
    assert {r["score"] for r in text_quality.score_documents(docs, untrained, ["doc_id"]).collect()} == {0.5}
