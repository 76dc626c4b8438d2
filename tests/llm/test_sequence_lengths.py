"""Packing a whole corpus by piece sizes, against packing piece by piece. All texts are made up."""

import random

import pytest

from roamledger.llm import sequence_lengths


def one_by_one(lengths, capacity):
    """(sequences, padding, documents cut), each piece placed on its own."""
    pieces = [p for n in lengths for p in [capacity] * (n // capacity) + [n % capacity] if p]
    rooms = []
    for size in sorted(pieces, reverse=True):
        fits = [r for r in rooms if r >= size]
        room = min(fits, default=capacity)
        if fits:
            rooms.remove(room)
        rooms.append(room - size)
    return len(rooms), sum(rooms), sum(n > capacity for n in lengths)


def test_counts_of_sizes_pack_like_single_pieces():
    rng = random.Random(4)
    for _ in range(400):
        capacity = rng.randrange(1, 40)
        sizes = [rng.randrange(1, capacity + 1) for _ in range(rng.randrange(0, 80))]
        counted = [(s, sizes.count(s)) for s in set(sizes)]
        assert sequence_lengths.sequences_needed(counted, capacity) == one_by_one(sizes, capacity)[0], (capacity, sizes)


def test_worked_example_and_odd_texts(spark):
    rows = [("a b c d e",), (" a\tb\n\nc ",), ("a b c",), (None,), ("",), (" \r\n",)]  # no-break spaces don't end words
    docs = spark.createDataFrame(rows, "text string").selectExpr("text", "1 as capacity", "2 as words")
    got = sequence_lengths.compare_lengths(docs, capacities=[4, 4]).collect()
    assert [tuple(r) for r in got] == [(4, 3, 10, 2, 2 / 12, 1, 48)]


def test_a_corpus_packs_like_single_pieces(spark):
    rng = random.Random(8)
    lengths = [rng.randrange(1, 90) for _ in range(300)] + [700] * 3
    docs = spark.createDataFrame([(" ".join("w" * n),) for n in lengths], "text string")
    got = {r.capacity: (r.sequences, r.padding, r.cut_documents) for r in
           sequence_lengths.compare_lengths(docs, capacities=[16, 64, 1000]).collect()}
    assert got == {c: one_by_one(lengths, c) for c in (16, 64, 1000)}


def test_without_documents_every_figure_is_zero(spark):
    none = spark.createDataFrame([], "text string")
    assert {tuple(r) for r in sequence_lengths.compare_lengths(none, capacities=[2, 8]).collect()} == {
        (2, 0, 0, 0, 0.0, 0, 0), (8, 0, 0, 0, 0.0, 0, 0)}
    with pytest.raises(ValueError):
        sequence_lengths.compare_lengths(none, capacities=[])
