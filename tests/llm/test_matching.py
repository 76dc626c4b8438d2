"""Search and near-duplicate operators against brute force. All texts are made up."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from roamledger.llm import decontamination, permutation_index, simhash
from roamledger.llm.components import components

VOCABULARY = [f"w{i}" for i in range(60)] + ["é", "Über", "X9"]


def passages(text, items, window=10):
    """Every position of every phrase, compared one by one."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for item, body in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), body or ""))
        n = min(window, len(own))
        for a in range(len(own) - n + 1 if n else 0):
            for b in range(len(words) - n + 1):
                if words[b: b + n] == own[a: a + n]:
                    hit |= set(range(b, b + n))
                    if item is not None:
                        found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def leaks(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choice(VOCABULARY) for _ in range(n))
    items = [(i, prose(rng.choice([12, 30, 45]))) for i in range(12)]
    items += [(20, "w1 W2"), (21, "é"), (22, None), (23, "..."), (24, items[0][1]), (None, prose(15)), (3, items[3][1])]
    docs = [(None, None), (100, ""), (101, "!!"), (102, "w1-w2"), (102, "w1-w2")]
    for i in range(60):
        text = prose(rng.choice([5, 50, 200]))
        if i % 2:
            words, own = text.split(), rng.choice(items[:12])[1].split()
            a = rng.randrange(len(own) - 9)
            words[rng.randrange(len(words) + 1):0] = own[a: a + rng.choice([9, 10, 14])]
            text = ", ".join(words)
        docs.append((i, text))
    return (spark.createDataFrame([(*d, "mine", 7) for d in docs], "doc_id long, text string, items string, n_words int"),
            spark.createDataFrame(items, "item_id long, text string"), docs, items)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_passages_equal_a_plain_search(leaks, block_bytes):
    docs, benchmark, rows, items = leaks
    got = decontamination.find_passages(docs, benchmark, block_bytes=block_bytes).collect()
    assert len(got) == len(rows)
    want = sorted((str(i), *map(str, passages(t, items))) for i, t in rows)
    assert sorted((str(r.doc_id), str(r.found.n_words), str(sum(s.end - s.start for s in r.found.spans)),
                   str(r.found["items"])) for r in got) == want


def test_passages_of_empty_tables(leaks):
    docs, benchmark, *_ = leaks
    assert decontamination.find_passages(docs.where("false"), benchmark).count() == 0
    assert all(r.found.spans == [] for r in decontamination.find_passages(docs, benchmark.where("false")).collect())


def test_most_of_a_clean_text_is_skipped():
    table = decontamination.phrase_tables([("a", b"one two three four five six seven eight nine ten eleven")], 10)[0]
    looked = []
    class Words(list):
        def __getitem__(self, at):
            looked.append(at)
            return super().__getitem__(at)
    assert list(table.search(Words([b"other"] * 9000))) == []
    assert len(looked) < 9000 / 8


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hs = [xxhash.xxh64_intdigest(" ".join(words[i: i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hs) > len(hs))


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "a B c", "a b c d", "Ünder x y z\x0bq r s t", "a b c d e f g " * 50])
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(None if text is None else text.encode()) % (1 << 64) == plain_fingerprint(text)


def test_fingerprint_of_blocks_equals_the_whole(monkeypatch):
    text = " ".join(str(i * 7919 % 1000) for i in range(3000)).encode()
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "BLOCK", 64)
    assert simhash.fingerprint(text) == whole


def test_position_groups_leave_no_pair_out():
    for least in range(1, 9):
        groups = simhash.position_groups(least)
        assert all(any(set(g) <= set(c) for g in groups) for c in combinations(range(8), least))
    assert len(simhash.position_groups(4)) == 20


@pytest.mark.parametrize("list_rows", [1024, 8])
def test_close_fingerprints_are_connected_as_by_brute_force(spark, list_rows):
    rng = random.Random(5)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(25):
            values.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.choice([0, 1, 2, 4, 5, 9]))))
    values = sorted(values)
    links = simhash.close_pairs(spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values],
                                                      "fingerprint long"), 4, list_rows)
    assert all((r.a ^ r.b).bit_count() <= 4 or ((r.a ^ r.b) % (1 << 64)).bit_count() <= 4 for r in links.collect())

    def groups(pairs):
        root = {v: v for v in values}
        def find(v):
            while root[v] != v:
                v = root[v]
            return v
        for a, b in pairs:
            root[find(a)] = find(b)
        out = {}
        for v in values:
            out.setdefault(find(v), set()).add(v)
        return sorted(map(sorted, out.values()))

    want = groups((a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 4)
    assert groups((r.a % (1 << 64), r.b % (1 << 64)) for r in links.collect()) == want


def test_near_copies_share_the_smallest_id(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base, "x"), (3, base + " more", "x"), (9, base.upper(), "x"), (9, base, None), (7, "quite another text here", "x"),
            (2, None, None), (4, "", "x"), (None, base, "x"), (None, "alone without any id at all", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in simhash.near_duplicates(docs).collect())
    assert got == sorted([("5", "3"), ("3", "3"), ("9", "3"), ("9", "3"), ("7", "7"), ("2", "2"), ("4", "2"), ("None", "3"),
                          ("None", "None")])
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 40)] + [(50, 51), (51, 52), (52, 50), (60, 60)]
    random.Random(6).shuffle(links)
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 1 for i in range(2, 40)}, 51: 50, 52: 50}


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(600, 16)).astype(np.float32)
    x[100:180] = x[3]
    rows = [(i, v.tolist(), 0.5) for i, v in enumerate(x)]
    odd = [(1000, None, 0.1), (1001, [0.0] * 16, 0.1), (1002, [float("nan")] * 16, 0.1), (1003, [None] + [1.0] * 15, 0.1),
           (1004, [float("inf")] * 16, 0.1), (1005, [1.0], 0.1), (None, x[0].tolist(), 0.1), (1006, [], 0.1), rows[7]]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score double"), x.astype(float)


def nearest(x, q, k):
    score = (x * x[q]).sum(1)
    return [i for i in sorted(range(len(x)), key=lambda i: (-score[i], i)) if i != q][:k]


def test_an_exhaustive_search_is_exact(vectors):
    table, x = vectors
    got = permutation_index.search(table, table.where("vec_id % 50 = 0"), k=20, rerank=1.0, shard_rows=100, query_rows=5).collect()
    assert len(got) == 12 * 20
    for q in range(0, 600, 50):
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 21))
        assert [r.vec_id for r in mine] == nearest(x, q, 20)
        assert [r.score for r in mine] == pytest.approx([(x[r.vec_id] * x[q]).sum() for r in mine], abs=1e-12)


def test_the_index_finds_nine_in_ten_neighbours(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(6000, 64)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = permutation_index.search(table, table.where("vec_id % 60 = 0")).collect()
    found = {(r.query_id, r.vec_id) for r in got}
    want = {(q, i) for q in range(0, 6000, 60) for i in nearest(x.astype(float), q, 20)}
    assert len(found & want) / len(want) >= 0.9


def test_the_index_finds_long_vectors_at_wide_angles(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(6000, 64))
    x *= np.exp(rng.normal(0, 1.5, (6000, 1))) / np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = permutation_index.search(table, table.where("vec_id % 60 = 0")).collect()
    found = {(r.query_id, r.vec_id) for r in got}
    want = {(q, i) for q in range(0, 6000, 60) for i in nearest(x, q, 20)}
    recall = len(found & want) / len(want)
    assert recall >= 0.95


def test_few_or_no_vectors(vectors):
    table, _ = vectors
    few = table.where("vec_id in (1, 2, 3, 1001)")
    assert permutation_index.search(few, few.where("vec_id = 1")).count() == 2
    assert permutation_index.search(few.where("false"), few).count() == 0
    assert permutation_index.search(few, few.where("false")).count() == 0


def test_footrule_distance():
    orders = np.array([[0, 1, 2], [2, 1, 0], [3, 4, 5], [0, 3, 1]])
    postings = [(np.nonzero(orders == p)[0], np.nonzero(orders == p)[1]) for p in range(6)]
    assert permutation_index.footrule(postings, np.array([0, 1, 2]), 4).tolist() == [0, 4, 12, 0 + 1 + 1 + 2]
