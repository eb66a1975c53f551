"""The table jobs against brute force on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import json
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hirelens.llm import decontaminate, repeats, sharding, simhash, tool_calls, toxicity
from hirelens.operators.graph import connected_components
from hirelens.sources.sinks import stored


def components(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprint_is_the_bitwise_majority():
    words = "the cat  sat on\tthe mat the CAT sat".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint("the cat  sat on\tthe mat the CAT sat", 3) % (1 << 64) == want
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0
    assert simhash.fingerprint("A b", 3) % (1 << 64) == xxhash.xxh64_intdigest("a b", 42)


@pytest.mark.parametrize("max_bits", [1, 2])
def test_near_links_connect_what_all_pairs_connect(spark, max_bits):
    rng = random.Random(4)
    values = {rng.getrandbits(64) - (1 << 63) for _ in range(60)}
    for v in list(values):
        for _ in range(rng.choice([0, 1, 8])):
            for b in rng.sample(range(64), rng.randint(1, 3)):
                v ^= (1 << b) if b < 63 else -(1 << 63)
            values.add(v)
    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= max_bits]
    want = components(values, near)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "simhash long"), max_bits=max_bits)
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert len(near) > 50 and {v: got.get(v, v) for v in values} == want


def test_one_document_of_a_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (2, text + " more"), (2, text + " more"), (9, "another text entirely, of its own"), (None, text), (7, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 2, 7, 9]
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0


def brute_cut(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for s in range(len(raw) - repeats.LENGTH + 1):
            if (w := raw[s : s + repeats.LENGTH]) in seen:
                gone[s : s + repeats.LENGTH] = b"\1" * repeats.LENGTH
            seen.add(w)
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest()
    return out


@pytest.mark.parametrize(("seed", "crowd"), [(1, repeats.CROWD), (2, repeats.CROWD), (3, 0), (4, 5)])
def test_repeats_equal_brute_force(spark, monkeypatch, seed, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(seed)

    def noise(n):
        return "".join(rng.choice("abcdé \n") for _ in range(n))

    passages = [noise(n) for n in (50, 99, 100, 101, 130, 300, 900)]
    rows = [(d, "".join(rng.choice(passages) if rng.random() < 0.6 else noise(rng.randint(0, 200)) for _ in range(rng.randint(0, 6))))
            for d in range(150)]
    rows += [(200 + d, "ab" * rng.randint(50, 300)) for d in range(4)] + [(300, "a" * 700 + "b"), (301, None), (302, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: tuple(r)[1:] for r in repeats.repeat_report(docs).collect()}
    assert got == brute_cut(rows)
    left = {r["doc_id"]: r["text"] for r in repeats.without_repeats(docs).collect()}
    assert left[0] == rows[0][1] or got[0][1] > 0
    assert set(left) == set(got)


ITEM = "Anna has 12 apples and gives 5 kg of them to her brother before she walks 3 km to the old market."


def test_reparameterised_questions_are_found(spark):
    other = ITEM.replace("Anna", "Bert").replace("12", "7").replace("5", "2,5").replace("3 km", "9 miles")
    mixed = ITEM.replace("12 apples", "7 apples") + " " + " ".join("other words follow here".split() * 5)
    docs = [(1, f"Some text before. {other} And after."), (2, "Quite another text about 12 apples and a market."), (3, None), (4, ""), (5, mixed)]
    bench = spark.createDataFrame([(0, ITEM), (1, None), (2, "")], "item_id long, text string")
    docs = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, item_id int")
    assert {r["doc_id"] for r in decontaminate.contaminated(docs, bench).collect()} == {1, 5}
    kept = decontaminate.remove_contaminated(docs, bench)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, 3, 4}


def found_in(spark, item, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(0, item)], "item_id long, text string")
    return {r["doc_id"] for r in decontaminate.contaminated(docs, bench).collect()}


def test_a_name_may_have_another_number_of_words(spark):
    item = "How many apples does Anna have left after she gives 5 of them to Bert?"
    texts = [item.replace("Anna", name) for name in ("Mary Ann", "J. R. Smith-Jones", "Mary\nAnn O'Neill", "the girl next door")]
    assert found_in(spark, item, *texts) == {0, 1, 2}


def test_units_compare_in_one_form_and_new_values_may_coincide(spark):
    item = "a pump fills the tank in 1 hour and a second pump fills it in 3 hours so how long do both take"
    assert found_in(spark, item, item.replace("1 hour", "2 hours").replace("3", "5"), item.replace("1 hour", "4 hours").replace("3", "4")) == {0, 1}


def test_a_clash_costs_only_the_windows_that_hold_it(spark):
    item = "there are 3 red boxes " + " ".join("abcdefghijklmnopqrstuvwxyz" * 2) + " and 3 more"
    assert found_in(spark, item, item.replace("3 more", "8 more"), item.replace("3", "8")) == {0, 1}


def test_short_items_are_found_word_by_word(spark):
    page = "The quiz began at eight. {} Nobody in the room had an answer, so the next round began."
    texts = [page.format("Who wrote Hamlet?"), page.format("Who wrote Emma?"), "who wrote\nHamlet", "Who wrote Hamlet", "", None]
    assert found_in(spark, "Who wrote Hamlet?", *texts) == {0, 3}
    assert found_in(spark, "Name 4 rivers.", page.format("Name 4 rivers!"), page.format("Name 5 rivers!"), "4 rivers") == {0}
    assert found_in(spark, "Hamlet", *texts, "Hamlet.", "Hamlet Hamlet") == {6}


def test_values_must_map_one_to_one(spark):
    item = "add 1 to 2 then add 3 to 4 then add 1 to 2 again and once more add 3 to 4 and stop"
    same = item.translate(str.maketrans("1234", "5678"))
    docs = spark.createDataFrame([(1, same), (2, same.replace("5", "6")), (3, item.replace("1", "9", 1))], "doc_id long, text string")
    bench = spark.createDataFrame([(0, item)], "item_id long, text string")
    assert [r["doc_id"] for r in decontaminate.contaminated(docs, bench).collect()] == [1]


def test_shards_fit_and_only_full_buckets_split(spark):
    rows = [(i, "x" * (i % 90)) for i in range(400)] + [(1000, "y" * 5000)] + [(7, "same" * 20)] * 200 + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.assign_shards(docs, 1000).collect()
    assert len(got) == len(rows)
    sizes, members = {}, {}
    for r in got:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["n_bytes"]
        members[r["shard"]] = members.get(r["shard"], 0) + 1
    assert all(n <= 1000 or members[s] == 1 for s, n in sizes.items())
    for shard in sizes:  # no shard lies inside another, and each parent was too full to stay whole
        assert not any(o != shard and o.startswith(shard) for o in sizes)
        assert sum(n for o, n in sizes.items() if o.startswith(shard[:-1])) > 1000
    assert {r["shard"] for r in sharding.assign_shards(docs, 1 << 30).collect()} == {""}
    assert sharding.assign_shards(docs.limit(0), 10).count() == 0


def test_written_shards_hold_every_row_as_it_was(spark, scratch):
    rows = [(i, "x" * (i % 90), "a") for i in range(200)] + [(7, "same" * 20, "b")] * 60 + [(None, "lost?", "c")] * 3 + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    written = sharding.write_shards(docs, f"{scratch}/many", 1000)
    got = written.collect()
    assert sorted((tuple(r)[:3] for r in got), key=repr) == sorted(rows, key=repr)
    placed = sharding.assign_shards(docs, 1000)
    assert {r["_shard"] for r in got} and max(r[1] for r in written.groupBy("_shard").agg(F.sum(F.length("text"))).collect()) <= 1000
    assert placed.count() == len(rows)
    assert {r["_shard"] for r in sharding.write_shards(docs, f"{scratch}/one", 1 << 30).collect()} == {""}
    assert sharding.write_shards(docs.limit(0), f"{scratch}/none", 10).count() == 0


def test_calls_are_linked_ordered_and_checked(spark):
    calls = [
        (1, 1, "a", "search", '{"query": "x", "limit": 3}'), (1, 3, "b", "search", '{"limit": "3", "query": "{{a}}"}'),
        (1, 2, "c", "search", '{"query": "{{b}}", "more": 1}'), (1, 5, "d", "search", '{"query": "{{e}}"}'),
        (1, 6, "e", "search", '{"query": "{{d}}"}'), (1, 7, "f", "none", "[1]"), (1, 8, "a", "search", "{}"), (1, 9, None, "search", "{}"),
    ]
    schemas = spark.createDataFrame([("search", "query", "string", True), ("search", "limit", "integer", False)],
                                    "name string, param string, type string, required boolean")
    out = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn int, call_id string, name string, arguments string"),
        spark.createDataFrame([("a", 2, "later"), ("a", 1, "first"), ("z", 1, "lost")], "call_id string, turn int, content string"), schemas)
    got = {r["call_id"]: r for r in out.collect()}
    assert {k: r["level"] for k, r in got.items()} == {"a": 0, "b": 1, "c": 2, "d": None, "e": None, "f": 0}
    assert got["a"]["message"] == '{"arguments":{"limit":3,"query":"x"},"id":"a","name":"search","result":"first"}'
    assert got["a"]["repeats"] == 1 and got["a"]["errors"] == []
    assert got["b"]["errors"] == ["limit is string, not integer"] and got["c"]["errors"] == ["unknown argument more"]
    assert got["f"]["errors"] == ["arguments are not a JSON object", "unknown tool"]
    assert json.loads(got["b"]["message"])["arguments"] == {"limit": "3", "query": "{{a}}"}


def test_json_types_and_unreadable_arguments(spark):
    # Tool calls made up for the test.
    given = ['{"x": 1.5}', '{"x": 2}', '{"x": 1e300}', '{"x": "2"}', '{"x": null}', '{"x": [1]}', "{broken", None]
    out = tool_calls.link_tool_calls(
        spark.createDataFrame([(1, i, str(i), "scale", a) for i, a in enumerate(given)], "conv_id long, turn int, call_id string, name string, arguments string"),
        spark.createDataFrame([], "conv_id long, call_id string, turn int, content string"),
        spark.createDataFrame([("scale", "x", "number", True)], "name string, param string, type string, required boolean"))
    rows = out.orderBy("turn").collect()
    unread = ["arguments are not a JSON object"]
    assert [r["errors"] for r in rows] == [[], [], [], ["x is string, not number"], ["x is null, not number"], ["x is array, not number"], unread, unread]
    messages = [json.loads(r["message"]) for r in rows]
    assert all(m["result"] is None for m in messages) and messages[6]["arguments"] == "{broken" and messages[7]["arguments"] is None


def levels(spark, needs):
    """Levels of calls made up for the test, each with the calls whose results it uses."""
    calls = [(1, i, f"c{i}", " ".join("{{c%s}}" % n for n in wanted)) for i, wanted in needs.items()]
    df = spark.createDataFrame(calls, "conv_id long, turn int, call_id string, arguments string").withColumn("call", F.struct("conv_id", "call_id"))
    return {int(r["call"]["call_id"][1:]): r["level"] for r in tool_calls._levels(df).collect()}


def brute_levels(needs):
    known, size = {}, -1
    while len(known) > size:
        size = len(known)
        known |= {c: max((known[n] + 1 for n in wanted), default=0) for c, wanted in needs.items() if all(n in known for n in wanted)}
    return known


def test_long_chains_are_ordered_in_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(tool_calls, "stored", lambda df, name: rounds.append(name) or stored(df, name))
    chain = {i: [i - 1] if i else [] for i in range(1000)}
    assert levels(spark, chain) == {i: i for i in chain}
    assert len(rounds) <= 13
    assert levels(spark, {i: {i - 1, 0} if i else set() for i in range(300)}) == {i: i for i in range(300)}


@pytest.mark.parametrize("seed", range(4))
def test_levels_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    n = 60
    # Mostly earlier calls; a few later ones make circles, and calls from 60 on do not exist.
    needs = {i: {rng.randrange(n + 2) if rng.random() < 0.04 else rng.randrange(max(i - 4, 0), i) for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))} if i else set()
             for i in range(n)}
    assert levels(spark, needs) == brute_levels(needs)


def test_equal_numbers_are_written_alike(spark):
    # Arguments made up for the test.
    same = [["1", "1.0", "1e0", "10E-1"], ["100", "1e2", "100.00"], ["1.5e10", "15000000000"], ["0.00000025", "2.5e-7"], ["-1234.5", "-1.2345e3"],
            ["0", "-0.0", "0e5"], ["1e300", "1" + "0" * 300], ["1.25e-30", "0." + "0" * 29 + "125"], ["12345678901234567890"], ["-0.001", "-1e-3"]]
    given = [(g, f'{{"x": [{n}, {{"y": {n}}}], "s": "1.0 1e2 \\\\ \\" :1.0,"}}') for g, forms in enumerate(same) for n in forms]
    out = tool_calls.link_tool_calls(
        spark.createDataFrame([(g, i, "a%s" % i, "t", a) for i, (g, a) in enumerate(given)], "conv_id long, turn int, call_id string, name string, arguments string"),
        spark.createDataFrame([], "conv_id long, call_id string, turn int, content string"),
        spark.createDataFrame([], "name string, param string, type string, required boolean"))
    seen = {}
    for r in out.collect():
        arguments = json.loads(r["message"])["arguments"]
        assert arguments["s"] == '1.0 1e2 \\ " :1.0,' and arguments["x"][0] == pytest.approx(float(same[r["conv_id"]][0]), rel=1e-15)
        seen.setdefault(r["conv_id"], set()).add(r["message"].split('"id"')[0])
    assert [len(seen[g]) for g in range(len(same))] == [1] * len(same)


def test_conversations_may_number_their_calls_alike(spark):
    # Conversations made up for the test; the one without a number is told apart too.
    calls = [(c, i, f"call_{i}", "search", '{"query": "%s"}' % ("{{call_0}}" if i else c)) for c in (1, 2, None) for i in (0, 1)]
    results = [(c, f"call_{i}", i, f"{c} {i}") for c in (1, 2, None) for i in (0, 1)]
    out = tool_calls.link_tool_calls(
        spark.createDataFrame([*calls, (3, 0, "call_1", "search", '{"query": "{{call_0}}", "x": 1}')],
                              "conv_id long, turn int, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id int, call_id string, turn int, content string"),
        spark.createDataFrame([("search", "query", "string", True)], "name string, param string, type string, required boolean"))
    got = {(r["conv_id"], r["call_id"]): (r["level"], json.loads(r["message"]).get("result"), r["errors"], r["repeats"]) for r in out.collect()}
    want = {(c, f"call_{i}"): (i, f"{c} {i}", [], 0) for c in (1, 2, None) for i in (0, 1)}
    assert got == want | {(3, "call_1"): (None, None, ["unknown argument x"], 0)}


def test_toxicity_is_learned_from_positive_and_unlabelled_text(spark):
    rng = random.Random(0)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(300)]
    rows = []
    for d in range(1200):
        toxic = d % 6 == 0
        text = rng.choices(words, k=40) + ["zorkful" + rng.choice(["ly", "", "ness"])] * 2 * toxic
        rng.shuffle(text)
        rows.append((d, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.filter(~toxicity.held_out()).select("doc_id", "toxic"))
    scored = toxicity.score_documents(docs.filter(toxicity.held_out()), model, ["doc_id", "toxic"]).collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in scored]) > 0.97
    empty = toxicity.train(docs.drop("toxic"), docs.select("doc_id", F.lit(0).alias("toxic")))
    assert {r["predicted"] for r in toxicity.score_documents(docs, empty, ["doc_id"]).collect()} == {0}
