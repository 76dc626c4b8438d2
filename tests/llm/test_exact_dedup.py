"""Exact duplicates against a plain grouping. All texts are made up."""

import hashlib
import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from roamledger.llm import exact_dedup


@pytest.mark.parametrize("rows", [1, 2, 3, 1000])
def test_a_filter_gives_back_its_fingerprints_and_merges_without_loss(rows):
    rng = np.random.default_rng(rows)
    seen = [rng.integers(0, 1 << 64, rows, np.uint64) for _ in range(3)]
    seen[1][0] = seen[0][0]
    seen[2][0] = (1 << 64) - 1
    both = [np.unique(np.append(s, s[:1]), return_counts=True) for s in seen]
    stored = [exact_dedup.read_filter(SimpleNamespace(**exact_dedup.build_filter(*f))) for f in both]
    for (p, c), (q, d) in zip(both, stored):
        assert p.tolist() == q.tolist() and c.tolist() == d.tolist()
    prints, counts = exact_dedup.merge(stored)
    want = Counter(x for s in seen for x in s.tolist() + [int(s[0])])
    assert dict(zip(prints.tolist(), counts.tolist())) == want


def test_a_filter_takes_less_room_than_its_fingerprints():
    prints = np.unique(np.random.default_rng(0).integers(0, 1 << 64, 60000, np.uint64))
    f = exact_dedup.build_filter(prints, np.ones(len(prints), np.int64))
    assert sum(len(v) for v in f.values() if isinstance(v, bytes)) < 7 * len(prints)


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(i)
    out = Counter()
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (i is None, i or 0))
        first = True
        for i in sorted(ids, key=lambda i: (i is None, i or 0)):
            out[i, keep, len(ids), first, hashlib.sha256(text.encode()).hexdigest()] += 1
            first = False
    return out


@pytest.mark.parametrize("limits", [{}, {"broadcast_rows": 0, "filter_rows": 16}])
def test_equal_texts_keep_the_smallest_id(spark, limits):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("abcdef") for _ in range(rng.randrange(1, 5))) for _ in range(300)]
    texts += ["", None, " ", "\t\n", "a  b", "a\nb", "a b", " a b", "a b ", "A b", "x" * 300000, "x" * 300000, "a\0b"]
    texts += ["common text"] * 200
    rows = list(enumerate(texts)) + [(5, texts[5]), (5, "again"), (None, "common text"), (None, "none"), (None, "none")]
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, "y", 1) for r in rows], "doc_id long, text string, row string, copies int").repartition(6)
    got = Counter(map(tuple, exact_dedup.exact_duplicates(df, **limits).collect()))
    assert got == expected(rows)


def test_no_documents_give_no_rows(spark):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
