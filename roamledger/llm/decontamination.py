"""Benchmark passages in documents, by Wu-Manber search over words.

All runs of ``window`` words of the benchmark items are searched at once. The block of words under the
end of the search window tells how far no run can end, so most of a text is skipped; a block that ends a
run leads through its bucket, and the run's first words, to the few runs that are then compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.llm.text import ALNUM
from roamledger.sources.store import checkpointed

#: Benchmark text searched for at a time; more of it takes further passes over the documents.
BLOCK_BYTES = 2 << 20
PART_WORDS = 20_000
FOUND = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"


class PhraseTable:
    """Shift and bucket tables for phrases of one length. A phrase belongs to one or more items."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.longest = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, dict[tuple, set]]] = defaultdict(lambda: defaultdict(dict))

    def add(self, phrase: tuple, item: str) -> None:
        for end in range(self.block, self.length + 1):
            block = phrase[end - self.block: end]
            self.shift[block] = min(self.shift.get(block, self.longest), self.length - end)
        same_ends = self.buckets[phrase[-self.block:]][phrase[: self.block]]
        same_ends.setdefault(phrase, set()).add(item)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """(end, items) of each place where a phrase ends."""
        end, size, shift, longest, length = self.length, self.block, self.shift, self.longest, self.length
        while end <= len(words):
            block = tuple(words[end - size: end])
            skip = shift.get(block, longest)
            if not skip:
                start = end - length
                likely = self.buckets[block].get(tuple(words[start: start + size])) if block in self.buckets else None
                if likely and (items := likely.get(tuple(words[start: end]))):
                    yield end, items
                skip = 1
            end += skip


def split_words(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or b"").translate(ALNUM).split()


def phrase_tables(items: list[tuple[str, bytes]], window: int) -> list[PhraseTable]:
    """Tables by phrase length: ``window``, and the whole length of each shorter item."""
    tables: dict[int, PhraseTable] = {}
    for item, text in items:
        words = split_words(text)
        length = min(window, len(words))
        for at in range(len(words) - length + 1 if length else 0):
            tables.setdefault(length, PhraseTable(length)).add(tuple(words[at: at + length]), item)
    return list(tables.values())


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", window: int = 10, out: str = "found",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a column ``out`` that tells what each text shares with the benchmark.

    ``out`` is struct<n_words, spans, items>: the text's words, the spans of words covered by passages
    (start included, end not, apart from each other), and the ids of the items they come from, as
    sorted strings. An item shorter than ``window`` counts where it occurs whole. Null and empty texts
    have no words and no spans. An item without an id is searched for, but not named.

    Items are sent to the tasks in blocks of about ``block_bytes``; each further block takes another pass,
    so a benchmark of any size is searched for with the same memory.
    """
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for item, text in zip(b.item, b.text):
                words = split_words(text)
                for at in range(0, max(1, len(words) - window + 1), PART_WORDS):
                    rows.append((item, b" ".join(words[at: at + PART_WORDS + window - 1])))
            yield pd.DataFrame(rows, columns=["item", "text"])

    items = checkpointed(benchmark.select(F.col(item_id_col).cast("string").alias("item"),
                                          F.col(item_text_col).cast("binary").alias("text"))
                         .where("text is not null").mapInPandas(parts, "item string, text binary").distinct())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // block_bytes) or 1
    done = docs.withColumn(out, F.lit(None).cast(f"struct<{_fields()}>"))
    for k in range(passes):
        block = [(r.item, bytes(r.text)) for r in
                 items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()]
        if k:
            done = checkpointed(done)
        done = done.withColumn(out, _search(block, window)(F.col(text_col).cast("binary"), F.col(out)))
    return done


def _fields() -> str:
    return "n_words:long,spans:array<struct<start:long,end:long>>,items:array<string>"


def _search(items: list[tuple[str, bytes]], window: int):
    tables: list[PhraseTable] = []

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        if not tables:
            tables.extend(phrase_tables(items, window))
        rows = []
        for text, spans, names in zip(texts, before.spans, before["items"]):
            words = split_words(text)
            spans = [] if spans is None else [(s["start"], s["end"]) for s in spans]
            names = set() if names is None else set(names)
            for table in tables:
                for end, found in table.search(words):
                    names |= found
                    if spans and spans[-1][0] <= end - table.length <= spans[-1][1] <= end:
                        spans[-1] = (spans[-1][0], end)
                    else:
                        spans.append((end - table.length, end))
            rows.append((len(words), _merged(spans), sorted(n for n in names if n is not None)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search.asNondeterministic()


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out
