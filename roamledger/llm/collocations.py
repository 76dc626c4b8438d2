"""Collocations: phrases whose words occur together far more often than chance, for each language.

Phrases are counted with the stripes pattern. Each prefix keys a stripe, a counter of the words that follow it; tasks
merge their own stripes first, then Spark brings the stripes of a prefix together and adds them up element by element.
A stripe's elements are the counts of its prefix's extensions. Their largest tells whether a longer phrase always
takes the prefix's place, and the prefix's own total is an element of the stripe of its own prefix.

A phrase is no more frequent than its parts, so stripes of longer prefixes only hold extensions of which both the part
without the last word and that without the first are frequent. Tasks know those from a bitmap of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamledger.llm.text import LOWER, mix, word_hashes
from roamledger.sources.store import checkpointed

UNKNOWN_LANGUAGE = "und"
#: As LOWER, with the ends of pieces (.,;:!? and line breaks) as line feeds and tabs as spaces.
PIECES = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in LOWER)
#: Elements of one group of stripes, bytes of text taken at a time, and parts by next word that a stripe is dealt in.
ELEMENTS, TEXT_BYTES, STRIPE_PARTS = 1 << 20, 1 << 23, 4096


def _extended(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word, from those of both."""
    return mix(phrases * np.uint64(0x9E3779B97F4A7C15) + words)


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(hash of each word, number of its piece, hash of its language) over about ``TEXT_BYTES`` of texts at a time."""
    def words(texts: list[bytes], seeds: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = b"\n".join(texts).translate(PIECES)
        a = np.frombuffer(data, np.uint8)
        inside = np.zeros(len(a) + 1, np.int8)
        inside[1:] = (a != 32) & (a != 10)
        start = np.flatnonzero(np.diff(inside) == 1)
        text_start = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
        seed = np.array(seeds, np.int64).view(np.uint64)[np.searchsorted(text_start, start, "right") - 1]
        return word_hashes(data.replace(b"\n", b" ")), np.searchsorted(np.flatnonzero(a == 10), start), seed

    for b in batches:
        if len(b):
            part = b.text.map(len).cumsum() // TEXT_BYTES
            for _, rows in b.groupby(part):
                yield words(rows.text.tolist(), rows.seed.tolist())


def _merged(stripes: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """(prefix, next word, count) of each element of several stripes, equal elements added up."""
    prefix, word, count = (np.concatenate(part) for part in zip(*stripes))
    if not len(prefix):
        return prefix, word, count
    phrase = _extended(prefix, word)
    order = np.argsort(phrase)
    phrase = phrase[order]
    first = np.flatnonzero(np.append(True, phrase[1:] != phrase[:-1]))
    return prefix[order][first], word[order][first], np.add.reduceat(count[order], first)


def _extensions(texts: DataFrame, length: int, frequent: np.ndarray, groups: int, least: int) -> DataFrame:
    """(``id``, ``prefix``, ``word``, ``f``) for each phrase of ``length`` words that occurs ``least`` times.

    ``frequent`` marks the hashes of frequent phrases one word shorter; others can be marked too.
    """
    mask = np.uint64(len(frequent) * 8 - 1)

    def marked(ids: np.ndarray) -> np.ndarray:
        at = ids & mask
        return (frequent[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def stripes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, ...]] = []
        size = 0
        for word, piece, seed in _texts(batches):
            if len(word) < length:
                continue
            part = _extended(seed, word)
            for i in range(1, length - 1):
                part = _extended(part[:-1], word[i:])
            known = marked(part)
            at = np.flatnonzero(known[:-1] & known[1:] & (piece[: 1 - length] == piece[length - 1:]))
            held.append(_merged([(part[at], word[at + length - 1], np.ones(len(at), np.int64))]))
            size += len(held[-1][0])
            if size > 4 * ELEMENTS:
                held = [_merged(held)]
                size = len(held[0][0])
                if size > 2 * ELEMENTS:
                    yield from dealt(*held.pop())
                    size = 0
        if size:
            yield from dealt(*_merged(held))

    def dealt(prefix: np.ndarray, word: np.ndarray, count: np.ndarray) -> Iterator[pd.DataFrame]:
        # a common prefix has many next words, so its stripe is dealt over several groups
        group = (mix(prefix + word % np.uint64(STRIPE_PARTS)) % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        cuts = np.flatnonzero(np.diff(group[order])) + 1
        for own in np.split(order, cuts):
            yield pd.DataFrame([{"stripes": int(group[own[0]]), "prefix": prefix[own].tobytes(), "word": word[own].tobytes(),
                                 "seen": count[own].tobytes()}])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        prefix, word, count = _merged([tuple(map(np.frombuffer, row, (np.uint64, np.uint64, np.int64)))
                                       for row in zip(group.prefix, group.word, group.seen)])
        kept = count >= least
        prefix, word = prefix[kept], word[kept]
        return pd.DataFrame({"id": _extended(prefix, word).view(np.int64), "prefix": prefix.view(np.int64),
                             "word": word.view(np.int64), "f": count[kept]})

    sent = texts.mapInPandas(stripes, "stripes long, prefix binary, word binary, seen binary")
    return sent.groupBy("stripes").applyInPandas(merge, "id long, prefix long, word long, f long")


def _bitmap(phrases: DataFrame, bits: int) -> np.ndarray:
    """2^``bits`` bits, of which those at the ``id`` of each phrase, modulo their number, are set."""
    at = F.col("id").bitwiseAND(F.lit((1 << bits) - 1)) + 1  # the functions count bits from 1
    parts = phrases.groupBy(F.bitmap_bucket_number(at).alias("n")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect()
    found = np.zeros(1 << (bits - 3), np.uint8)
    for r in parts:
        part = np.frombuffer(r.bits, np.uint8)
        found[(r.n - 1) * len(part): r.n * len(part)] = part
    return found


def count_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5, least: int = 100,
                  filter_bits: int = 26) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times in their language, and the languages' sizes.

    The first table has ``lang``, ``words`` and ``f``, how often these words follow each other within one piece of a
    text; the second ``lang`` and ``n``, all words of the language. A-Z count as a-z. Pieces end at .,;:!? and line
    breaks, words at spaces and tabs. A null language is ``und``; null and empty texts have no words. ``filter_bits``
    sizes the bitmap of frequent phrases: if it is too small for a corpus, more is counted in vain, but no less.
    """
    lang = F.coalesce(lang_col, F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    text = F.translate(F.col(text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # the stripe of the empty prefix: every word of the language
    words = docs.select(lang, F.explode(F.split(text, r"[ \t.,;:!?\n-\r]+")).alias("word")).where("word <> ''")
    words = checkpointed(words.groupBy("lang", "word").agg(F.count("*").alias("f")))
    sizes = checkpointed(words.groupBy("lang").agg(F.sum("f").alias("n")))

    @F.pandas_udf("struct<id: long, word: long>")
    def hashes(word: pd.Series, seed: pd.Series) -> pd.DataFrame:
        own = np.array([word_hashes(w.encode())[0] for w in word], np.uint64)
        return pd.DataFrame({"id": _extended(seed.to_numpy(np.int64).view(np.uint64), own).view(np.int64), "word": own.view(np.int64)})

    known = checkpointed(words.where(F.col("f") >= least).withColumn("h", hashes("word", F.xxhash64("lang"))).select(
        "h.id", "lang", F.array("word").alias("words"), "f", F.col("h.word").alias("hash")))
    vocabulary = known.select("hash", F.col("words")[0].alias("own")).distinct()
    levels = [known.select("lang", "words", "f")]
    texts = docs.select(F.xxhash64(lang).alias("seed"), F.col(text_col).cast("binary").alias("text")).where("text is not null")
    groups = (sizes.agg(F.sum("n")).first()[0] or 0) // ELEMENTS + 1
    for length in range(2, longest + 1):
        found = _extensions(texts, length, _bitmap(known, filter_bits), groups, least)
        prefixes = known.select(F.col("id").alias("prefix"), "lang", "words")
        known = checkpointed(found.join(prefixes, "prefix").join(vocabulary, F.col("word") == F.col("hash")).select(
            "id", "lang", F.concat("words", F.array("own")).alias("words"), "f"))
        levels.append(known.select("lang", "words", "f"))
    return reduce(DataFrame.union, levels), sizes


def _part(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.slice(words, start, length)


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5, least: int = 100,
                 covered: int = 100, top: int | None = 2000, filter_bits: int = 26) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language that stick together most (None: all of them).

    Columns: ``lang``, ``rank`` from 1, ``phrase``, ``a`` (how often it occurs), ``l`` and ``r`` (how often its parts
    do), ``n`` (words of the language) and ``score`` = floor(1000 a n / (l r)), all exact. Of the places where a phrase
    can be cut in two, the one of lowest score counts, then the first. Left out are phrases that lie in a longer one
    with at least ``covered`` percent of their occurrences. Order: score, a (both falling), phrase (by bytes).
    """
    phrases, sizes = count_phrases(docs, text_col, lang_col, longest, least, filter_bits)
    words, size = F.col("words"), F.size("words")
    # a phrase one word longer is at least as frequent as any that is longer still, so it is enough to look at those
    inner = F.explode(F.array(_part(words, 1, size - 1), _part(words, 2, size - 1)))
    longer = phrases.where(size > 2).select("lang", inner.alias("words"), F.col("f").alias("longer")).groupBy(
        "lang", "words").agg(F.max("longer").alias("longer"))
    kept = phrases.where(size > 1).join(longer, ["lang", "words"], "left").where(
        F.coalesce(F.col("longer"), F.lit(0)) * 100 < F.col("f") * covered)
    cuts = kept.select("lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumn("left", _part(words, 1, F.col("k"))).withColumn("right", _part(words, F.col("k") + 1, size - F.col("k")))
    for side in ("left", "right"):
        cuts = cuts.join(phrases.select("lang", F.col("words").alias(side), F.col("f").alias(side[0])), ["lang", side])
    exact = lambda *factors: reduce(lambda x, y: (x * y).cast("decimal(38,0)"), [f.cast("decimal(38,0)") for f in factors])
    cuts = cuts.join(F.broadcast(sizes) if sizes.count() < 10000 else sizes, "lang").withColumn("above", exact(
        F.lit(1000), F.col("a"), F.col("n"))).withColumn("below", exact(F.col("l"), F.col("r")))
    lowest = cuts.groupBy("lang", "words", "a", "n").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))
    found = lowest.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    if top is not None:  # first within parts of each language, so that no task gets all its phrases
        parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
        found = found.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top).drop("rank")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    ranked = ranked if top is None else ranked.where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
