"""The corpus jobs over a small folder, each against a plain computation. All texts and credentials are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from roamledger.llm import jobs

EN, DE = "the and of that house with river".split(), "der die und nicht haus mit fluss".split()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """The folder and its documents (id -> text), with benchmark items and vectors."""
    rng = random.Random(21)
    text = lambda words, n: " ".join(rng.choice(words) + rng.choice(["", "s", "er", "ing"]) for _ in range(n))
    docs = {i: text(DE if i % 3 == 0 else EN, rng.choice([5, 40, 90])) for i in range(80)}
    items = [(i, text(EN, 25)) for i in range(4)] + [(9, None)]
    docs |= {80: None, 81: "", 82: " \t", 83: "12 34", 84: docs[1], 85: docs[1].replace(" ", "\n"), 86: docs[2] + " more", 87: "A " + items[0][1] + " b",
             88: "Secret='abcdef1' password: short AKIA" + "A1" * 9 + " " + "0af" * 9, 89: "é api_key=ab.cd/ef+1 token:x", 90: "a\0 \0 a"}
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, None if i >= 80 else "de" if i % 3 == 0 else "en", "web", len(t or "")) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    vectors = np.random.default_rng(4).standard_normal((130, 8)).astype(np.float32)
    stored = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(140, None), (160, [0.0] * 8), (180, [float("nan")] * 8)]
    spark.createDataFrame(stored, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path, docs, items, vectors


def by_id(df):
    rows = df.collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(got)
    return got


@pytest.mark.parametrize("job, folds, held", [(jobs.language_predictions, 4, 2), (jobs.quality_scores, 5, 0), (jobs.toxicity_scores, 5, 0)])
def test_classifiers_hold_out_a_fold_and_score_every_document(spark, tables, job, folds, held):
    got = by_id(job(spark, tables[0]))
    assert set(got) == set(tables[1])
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % folds == held) and 0 <= r.score <= 1 for i, r in got.items())
    if job is jobs.language_predictions:
        assert {i for i, r in got.items() if r.lang_pred == "und"} == {80, 81, 82, 83}
        assert np.mean([got[i].lang_pred == ("de" if i % 3 == 0 else "en") for i in range(80)]) > 0.9
    else:
        assert all(r.predicted == (r.score >= 0.5) for r in got.values())


def test_shards_are_even_and_a_second_run_keeps_them(spark, tables, tmp_path):
    path, docs = tables[:2]
    got = by_id(jobs.document_shards(spark, path, str(tmp_path)))
    data = {i: (t or "").encode() for i, t in docs.items()}
    assert {i: (r.size, r.text_crc32) for i, r in got.items()} == {i: (len(t) + 16, zlib.crc32(t)) for i, t in data.items()}
    slots = {}
    for r in got.values():
        assert 0 <= r.shard < 40 and r.law == "bytes" and r.grown_shard is None
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = by_id(jobs.document_shards(spark, path, str(tmp_path)))
    assert {i: r.shard for i, r in again.items()} == {i: r.shard for i, r in got.items()}


def test_benchmark_passages(spark, tables):
    path, docs, items, _ = tables
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = {}
    for item, text in items:
        words = split(text)
        for i in range(len(words) - 9 if words else 0):
            windows.setdefault(tuple(words[i: i + 10]), set()).add(str(item))
    for i, r in by_id(jobs.benchmark_passages(spark, path)).items():
        words, hit, found = split(docs[i]), set(), set()
        for at in range(len(words) - 9):
            if tuple(words[at: at + 10]) in windows:
                hit |= set(range(at, at + 10))
                found |= windows[tuple(words[at: at + 10])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(words), len(hit), len(found), digest, bool(hit))


def test_near_duplicate_fingerprints(spark, tables):
    path, docs = tables[:2]
    prints = {}
    for i, text in docs.items():
        words = re.findall("[^\x20\x09-\x0d]+", lower(text))
        shingles = [" ".join(words[j: j + 4]) for j in range(max(1, len(words) - 3))] if words else []
        h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    group = {i: i for i in docs}
    for _ in docs:
        group = {i: min(group[j] for j in docs if (prints[i] ^ prints[j]).bit_count() <= 4) for i in docs}
    got = by_id(jobs.near_duplicate_groups(spark, path))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in docs}


def test_text_likelihoods(spark, tables):
    path, docs = tables[:2]
    tokens = {i: re.findall("[^\x20\x09-\x0d]+", lower(t)) + [None] for i, t in docs.items()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in docs}
    seen = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    total = sum(seen.values())
    for i, r in by_id(jobs.text_likelihoods(spark, path)).items():
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in tokens[i])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(tokens[i]), sum(w in seen for w in tokens[i]), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_secret_findings_and_a_second_run(spark, tables, tmp_path):
    path, docs = tables[:2]
    rules = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    first = by_id(jobs.secret_findings(spark, path, str(tmp_path)))
    for i, r in first.items():
        spans = sorted((m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(rules) for m in re.finditer(pattern, docs[i] or "") if len(m[group]) >= least)
        text = ",".join(f"{rules[k][0]}:{a}:{b}" for a, k, b in spans)
        assert r.spans == text and r.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == n for _, k, _ in spans) for n in range(3)]
    assert (first[88].n_assign, first[88].n_access, first[88].n_hex, first[89].n_assign) == (1, 1, 1, 1)
    assert by_id(jobs.secret_findings(spark, path, str(tmp_path))) == first


def test_nearest_vectors(spark, tables):
    path, vectors = tables[0], tables[3].astype(float)
    got = jobs.nearest_vectors(spark, path).orderBy("query_id", "rank").collect()
    assert len(got) == 7 * 20
    found = 0
    for q in range(0, 130, 20):
        mine = [r for r in got if r.query_id == q]
        scores = vectors @ vectors[q]
        assert [r.rank for r in mine] == list(range(1, 21)) and all(r.score == pytest.approx(scores[r.vec_id]) for r in mine)
        found += len({r.vec_id for r in mine} & set(sorted(set(range(130)) - {q}, key=lambda i: -scores[i])[:20]))
    assert found >= 0.9 * len(got)


def test_packing_collocations_copies_and_whitening(spark, tables):
    path, docs = tables[:2]
    assert {p.id for r in jobs.training_sequences(spark, path).collect() for p in r.pieces} >= {i for i, t in docs.items() if (t or "").split()}
    assert jobs.phrases_that_stick(spark, path).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    copies = by_id(jobs.exact_copies(spark, path))
    assert {i: r.keep_id for i, r in copies.items() if not r.kept} == {81: 80, 84: 1, 85: 1}
    white = jobs.whitened_vectors(spark, path).collect()
    assert len(white) == 4 * 131 and {r.n for r in white} == {131} and max(r.identity_error for r in white) < 1e-9
