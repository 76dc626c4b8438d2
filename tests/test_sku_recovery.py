"""SKUs recovered from product names, against a comparison of all names. All orders are made up."""

import math
import random
import re
from collections import Counter

import pytest

from roamledger.operators.sku_recovery import recover_skus


def plain(rows, least=0.8):
    words = lambda name: frozenset((name or "").lower().split())
    usable = lambda sku: (sku or "").strip().upper().startswith(("GK-", "GM-GK-", "TU-GK", "MM-GK", "WG-", "SM-"))
    known = Counter((words(r[2]), re.sub("^(TU|GM|MM)-GK-", "GK-", r[3].strip().upper())) for r in rows if usable(r[3]) and words(r[2]))
    names = {n for n, _ in known}
    seen = Counter(w for n in names for w in n)
    weigh = lambda ws: sum(math.log((len(names) + 2) / (seen[w] + 1)) for w in ws)
    digits = lambda ws: {w for w in ws if re.search("[0-9]", w)}
    out = {}
    for file, row, name, sku in rows:
        if not usable(sku):
            own = words(name)
            alike = {n: weigh(own & n) / weigh(own | n) for n in names if own and digits(own) == digits(n)}
            alike = {n: s for n, s in alike.items() if s >= least - 1e-9}
            best = max(alike.values(), default=None)
            votes = Counter()
            for (n, k), c in known.items():
                if n in alike and alike[n] >= best - 1e-9:
                    votes[k] += c
            out[file, row] = (min(votes, key=lambda k: (-votes[k], k)) if votes else None, best and pytest.approx(best))
    return out


def test_recovered_skus_equal_a_comparison_of_all_names(spark):
    rng = random.Random(6)
    vocabulary = [f"word{c}" for c in "abcdefghijklmnopqrst"] + ["eSIM", "Ünlimited", "data", "Travel"]
    names = [" ".join(rng.sample(vocabulary, 9) + [f"{rng.choice([3, 7])}", "1GB"]) for _ in range(40)]
    rows = []
    for i in range(500):
        words = rng.choice(names).split()
        if rng.random() < 0.6:
            words[rng.randrange(9)] = rng.choice(vocabulary + ["new"])
        sku = rng.choice([f" gk-A-{i % 7}-1GB", f"TU-GK-B-{i % 3}-1GB", "WG-X", None, "", "BUNDLE-1", "XX"])
        rows.append((f"f{i % 3}", i, "  ".join(words).upper() if i % 5 else " ".join(words), sku))
    rows += [("g", 1, None, None), ("g", 2, "  ", "BUNDLE"), ("g", 3, names[0], "GK-Z-1-1GB"), ("g", 4, names[0], None), ("g", 5, "unheard of", None)]
    got = recover_skus(spark.createDataFrame(rows, "source_file string, row_no long, product_name string, sku string")).collect()
    want = plain(rows)
    assert len(got) == len(want) and {(r.source_file, r.row_no): (r.sku, r.similarity) for r in got} == want
    assert sum(s is not None for s, _ in want.values()) > 100 and want["g", 4][1] == 1.0
