"""The ready jobs and the pipeline on small tables written for the tests, against brute force.

The texts, addresses and credentials below are made up.
"""

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from sparkprep.llm import queries, topk

SPACE = re.compile(r"[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

sha = lambda text: hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def made():
    rng = random.Random(9)
    words = {"aa": "ka lo mi nu pe ra si to".split(), "bb": "zeg vrik toll schaf dorn quib".split()}
    docs = []
    for i in range(120):
        lang = rng.choice(list(words))
        text = " ".join("".join(rng.choices(words[lang], k=2)) for _ in range(rng.randint(3, 90)))
        docs.append((i, text, lang if i % 5 else None, rng.choice(["hot", "hot", "b", None])))
    long = docs[3][1] + docs[4][1] * 3
    docs += [(200, None, None, None), (201, "", "aa", "b"), (202, " \n ", None, "b"), (203, long, "aa", "hot"), (204, long.replace(" ", "\t\n"), "aa", "hot"),
             (205, "password = abcdef99 at 10.0.0.7, mail a.b@made.example or +1 (212) 555-0100", "bb", "b"), (205, "again 4111 1111 1111 1111", None, None)]
    return docs


@pytest.fixture(scope="module")
def folder(spark, made, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(*d, len(d[1] or "")) for d in made], DOCUMENTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def test_exact_duplicate_groups(spark, made, folder):
    normal = [(i, SPACE.sub(" ", t or "")) for i, t, *_ in made]
    groups = {}
    for i, t in normal:
        groups.setdefault(t, []).append(i)
    want = [(i, min(groups[t]), len(groups[t]), i == min(groups[t]), sha(t)) for i, t in normal]
    assert rows(queries.exact_duplicate_groups(spark, folder)) == sorted(want, key=str)


def test_repeated_passages(spark, made, folder):
    raw, seen = [(i, (t or "").encode()) for i, t, *_ in made], {}
    for _, b in raw:
        for p in range(len(b) - 399):
            seen[b[p:p + 400]] = seen.get(b[p:p + 400], 0) + 1
    want = []
    for i, b in raw:
        gone = np.zeros(len(b) + 1, bool)
        for p in range(len(b) - 399):
            if seen[b[p:p + 400]] > 1:
                gone[p:p + 400] = True
        want.append((i, len(b), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), sha(bytes(x for x, g in zip(b, gone) if not g))))
    assert any(w[2] for w in want)
    assert rows(queries.repeated_passages(spark, folder)) == sorted(want, key=str)


def test_mixture_plan(spark, made, folder):
    sizes = {}
    for _, t, _, s in made:
        sizes[s] = sizes.get(s, 0) + len(WORD.findall(t or ""))
    # Sources in the order of their names, null last, weigh 1, 2 and 3.
    weights, targets, left = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), (1, 2, 3))), {}, sum(sizes.values())
    while True:
        share = {s: left * w / sum(w for t, w in weights.items() if t not in targets) for s, w in weights.items() if s not in targets}
        full = {s: 3.0 * sizes[s] for s, x in share.items() if x > 3 * sizes[s]}
        if not full:
            targets |= share
            break
        targets |= full
        left -= sum(full.values())
    of = {}
    for i, t, _, s in made:
        of.setdefault(i, []).append((len(WORD.findall(t or "")), sizes[s], s))
    taken = dict.fromkeys(sizes, 0)
    found = queries.mixture_plan(spark, folder).collect()
    assert len(found) == len(made)
    for r in found:
        source = next(s for n, size, s in of[r.doc_id] if (n, size) == (r.size, r.source_size))
        assert math.isclose(r.target, targets[source], rel_tol=1e-9) and r.taken <= 3 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)


def test_spans_of_secrets_and_personal_data(spark, folder):
    found = {r.doc_id: r for r in queries.secret_spans(spark, folder).where("n_assign > 0").collect()}
    assert list(found) == [205] and found[205].spans == "assign:0:19" and found[205].base_sha256 == sha("assign:0:19")
    people = [r for r in queries.personal_data_spans(spark, folder).collect() if r.doc_id == 205]
    got = {(r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in people}
    assert got == {(1, 1, 0, 1, sha("ip:23:31,email:38:54,phone:58:75")), (0, 0, 1, 0, sha("card:6:25"))}


def test_held_out_languages(spark, made, folder):
    found = queries.document_languages(spark, folder).collect()
    assert len(found) == len(made)
    lang = {i: l for i, _, l, _ in made if i < 200}
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        assert r.lang_pred == (lang.get(r.doc_id) or r.lang_pred)
        assert r.doc_id not in (200, 201, 202) or r.lang_pred == "und"


@pytest.mark.parametrize("block_rows", [1 << 16, 40])
def test_nearest_vectors(spark, tmp_path, monkeypatch, block_rows):
    monkeypatch.setattr(topk, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(3)
    made = [(i, [float(x) for x in rng.normal(0, 0.5, 6)]) for i in range(150)]
    made += [(20, made[20][1])] * 90 + [(500, None), (520, [0.1, None]), (540, [float("nan")] * 6), (560, [float("inf")] * 6)]
    spark.createDataFrame(made, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    usable = made[:240]
    ids = np.array([i for i, _ in usable])
    whole = np.floor(64 * np.array([v for _, v in usable], np.float32).astype(float)).astype(int)
    want = []
    for at, q in enumerate(ids):
        if q % 20 == 0:
            score = whole @ whole[at]
            best = [j for j in np.lexsort((ids, -score)) if ids[j] != q][:20]
            want += [(int(q), k + 1, int(ids[j]), int(score[j])) for k, j in enumerate(best)]
    # A query that is given several times shares its ranks.
    found = rows(queries.nearest_vectors(spark, str(tmp_path)).where("query_id <> 20"))
    assert found == sorted((w for w in want if w[0] != 20), key=str)


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")


def test_pipeline(spark, made, folder, tokenizer):
    out = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in out}
    assert out and not ids & {200, 201, 202, 204}  # no letters, or a copy of 203
    assert ids <= {i for i, *_ in made}


def test_stages_keep_columns_and_take_odd_rows(spark, folder, tokenizer):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for table in (docs, docs.limit(0), docs.where("text is null")):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, table, folder)
            assert found.columns == docs.columns, name
            assert table is docs or found.count() <= table.count()


def test_jobs_on_empty_tables(spark, tmp_path, tokenizer):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    for job in (queries.document_languages, queries.page_main_text, queries.near_duplicate_components, queries.repeated_passages,
                queries.mixture_plan, queries.token_digests, queries.exact_duplicate_groups, queries.personal_data_spans,
                queries.nearest_vectors, queries.secret_spans, queries.whitened_vectors, queries.similar_documents, corpus_pipeline.run):
        assert job(spark, str(tmp_path)).collect() == [], job.__name__
