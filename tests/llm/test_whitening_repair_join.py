"""Whitening, conversation repair and the n-gram join against brute-force versions.

All chat turns, texts and vectors below are made up for the tests.
"""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkprep.llm import conversations, jaccard, whitening


def vectors(spark, made):
    return spark.createDataFrame([(i, v) for i, v in enumerate(made)], "vec_id long, values array<long>").withColumn("component", F.lit("own"))


@pytest.mark.parametrize("scale", [1, 10 ** 12])
def test_whitening_equals_numpy(spark, scale):
    x = np.random.default_rng(1).integers(-50, 50, (120, 6)) * np.arange(1, 7) * scale + 1_000_000
    made = [[int(v) for v in r] for r in [*x, *x[:9]]] + [None, [1, None]]
    found = whitening.whiten(vectors(spark, made), count=4).toPandas()
    assert len(found) == 4 * 129 and set(found.n) == {120} and found.identity_error.max() < 1e-12
    e, v = np.linalg.eigh(np.cov((x / scale).T, bias=True))
    want = (x - x.mean(axis=0)) / scale @ v[:, ::-1][:, :4] / np.sqrt(e[::-1][:4])
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(got[:120]), np.abs(want), atol=1e-6) and np.array_equal(got[120:], got[:9])
    assert np.allclose(found.explained[:4], e[::-1][:4] / e.sum())
    exact = [sum((120 * int(a) - int(s)) ** 2 for a, s in zip(r, x.astype(object).sum(axis=0))) for r in x]
    assert [int(d) if d is not None else None for d in found[found.component == 1].sort_values("vec_id").deviation[:120]] == exact


def test_equal_roots_and_missing_rank(spark):
    cross = [[3 * s * (i == j) for j in range(4)] + [7] for i in range(4) for s in (1, -1)]
    found = whitening.whiten(vectors(spark, cross)).toPandas()
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert got.shape == (8, 4) and np.allclose(got.T @ got / 8, np.eye(4)) and np.allclose(found.explained, 0.25)
    assert whitening.whiten(vectors(spark, [[5, 5]] * 3)).count() == whitening.whiten(vectors(spark, cross).limit(0)).count() == 0


def test_polynomial_modulo_primes():
    rng = np.random.default_rng(3)
    primes = whitening.primes_below(1 << 31, 5)
    assert primes[0] == 2 ** 31 - 1 and all(pow(3, p - 1, p) == 1 for p in primes)
    for size in (1, 2, 5):
        m = rng.integers(-4, 5, (size, size)) * (rng.random((size, size)) < 0.6)
        want = np.rint(np.poly(m)).astype(int)
        assert whitening.polynomial_modulo(m.astype(object), primes).tolist() == [[int(c) % p for c in want] for p in primes]


def cheapest_repair(turns):
    """Tries all edits in the order of their cost and letters."""
    faults, seen = [], set()
    for turn in turns:
        end = (turn[1] or "").rstrip(" \t\n\v\f\r")
        faults.append("blank" if not end else "duplicate" if turn in seen else None if end[-1] in ".!?" else "truncated")
        seen.add(turn)
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, out = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, out, faults
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        steps = [(2, "I", at, r, "") for r in ("user", "assistant")]
        if at < len(turns):
            steps.append((3, "D", at + 1, None, None))
            if faults[at] in (None, "truncated"):
                more = faults[at] == "truncated"
                steps += [(more, "K", at + 1, *turns[at]), *((2 + more, "R", at + 1, r, turns[at][1]) for r in ("user", "assistant"))]
        for more, letter, after, role, text in steps:
            new = roles + (role or "x")[:1] * (letter != "D")
            if re.fullmatch("(s?(ua)*u?)?", new):
                heapq.heappush(heap, (cost + more, audit + letter, after, new, out + ((role, text),) * (letter != "D")))


@pytest.fixture(scope="module")
def chats():
    rng = random.Random(8)
    made = [(c, rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(["a.", "b", "", " \n", None, "c! ", "d?", "é.", "g"]))
            for c in range(60) for _ in range(rng.randint(1, 10))]
    return made + [(99, i // 2, ("user", "assistant")[i % 3 == 0], f"turn {i % 40}.") for i in range(600)]  # one long conversation


@pytest.mark.parametrize("partitions", [1, 8])
def test_repair_is_the_cheapest(spark, chats, partitions):
    table = spark.createDataFrame(chats, "conv_id long, turn int, role string, text string").withColumn("place", F.lit("own"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    repaired = conversations.repair(table)
    found = {r.conv_id: r for r in conversations.summaries(repaired).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", before)
    if partitions > 1:  # the long conversation is solved in parts
        assert repaired.where("conv_id = 99").select(F.shiftright("place", 33)).distinct().count() > 1
    by_id = defaultdict(list)
    for conv_id, turn, role, text in chats:
        by_id[conv_id].append((turn is not None, turn or 0, role is not None, role or "", text is not None, text or "", (role, text)))
    assert set(found) == set(by_id)
    for conv_id, rows in by_id.items():
        turns = [r[-1] for r in sorted(rows, key=lambda r: r[:-1])]
        cost, audit, out, faults = cheapest_repair(turns)
        known = {r[1] for r in rows if r[0]}
        r = found[conv_id]
        assert (r.cost, r.audit) == (cost, audit)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
        assert r.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, conversations.FAULTS))
        assert r.illegal == sum((a or "")[:1] + (b or "")[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    assert conversations.summaries(conversations.repair(table.limit(0))).count() == 0


def similar_by_force(rows, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if label[i] != label[j] and a and 100 * len(a & b) >= percent * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    return sorted((i, len(s), min(k for (k, _), other in zip(rows, label) if other == own)) for (i, _), s, own in zip(rows, sets, label))


@pytest.mark.parametrize("percent, list_rows", [(90, 4096), (90, 20), (60, 4096)])
def test_similar_documents(spark, monkeypatch, percent, list_rows):
    monkeypatch.setattr(jaccard, "LIST_ROWS", list_rows)
    rng = random.Random(1)
    words = [f"w{i}" for i in range(3000)]
    base = [rng.choices(words, k=n) for n in (12, 40, 90, 400)]
    rows = []
    for i in range(240):
        text = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, " ".join(text)))
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, "A"), (1004, "a"), (1005, "a B"), (5, "x y z w"), (5, "x y z w"), (1006, "same " * 30000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"size": F.lit("own"), "node": F.lit(1), "runs": F.lit(2)})
    assert sorted(tuple(r) for r in jaccard.similar_documents(docs, percent=percent).collect()) == similar_by_force(rows, percent)
    assert jaccard.similar_documents(docs.limit(0)).count() == 0
