"""Collocations against a plain count of all phrases. All texts are made up."""

import random
import re
from collections import Counter

import pytest

from roamledger.llm import collocations


def plain(rows, longest, least, covered, top):
    found = []
    by_lang = {}
    for lang, text in rows:
        by_lang.setdefault(lang or "und", []).append(text or "")
    for lang, texts in by_lang.items():
        f = Counter()
        for text in texts:
            text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            for piece in re.split("[.,;:!?\x0a-\x0d]", text):
                words = tuple(re.findall("[^ \t]+", piece))
                f.update(words[i: i + k] for k in range(1, longest + 1) for i in range(len(words) - k + 1))
        n = sum(c for p, c in f.items() if len(p) == 1)
        known = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        within = lambda p, q: len(q) > len(p) and any(q[i: i + len(p)] == p for i in range(len(q)))
        scored = []
        for p, a in known.items():
            if not any(within(p, q) and 100 * c >= covered * a for q, c in known.items()):
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


@pytest.mark.parametrize("covered, filter_bits", [(100, 26), (80, 18)])
def test_collocations_equal_a_plain_count(spark, covered, filter_bits):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(12)] + ["É", "\0", "a\0"]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(40))
        if i % 2:
            text += " New York city HALL " + rng.choice(["of the people", "of the", ""]) + " w0 w0 w0"
        rows.append((rng.choice(["en", "de", None]), text))
    rows += [("en", None), (None, ""), ("fr", " .. "), ("en", "one two"), ("en", rows[3][1]), ("en", rows[3][1])]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, words int, f string").repartition(5)
    got = collocations.collocations(df, least=15, covered=covered, top=30, filter_bits=filter_bits).collect()
    want = plain(rows, 5, 15, covered, 30)
    assert len(want) > 60 and sorted(map(tuple, got)) == want


def test_a_long_text_is_counted_whole_and_no_text_gives_no_phrase(spark, monkeypatch):
    df = spark.createDataFrame([("en", "so it goes " * 400000)], "lang string, text string")
    got = {r.phrase: r.a for r in collocations.collocations(df, longest=3).collect()}
    assert got["so it goes"] == 400000
    assert collocations.collocations(df.where("lang is null")).count() == 0
