"""Log-probabilities of whole documents under an interpolated bigram model ("deleted interpolation").

The chance of a token mixes three estimates: its share after the token before it, its share in the corpus,
and an even share. How much each counts depends on how often the token before was seen; the weights are
learned by expectation-maximisation on documents that were held out from the counts.

Counting moves no single tokens. Documents are gathered into batches of bounded size; each batch sends its
distinct words and word pairs with their counts to the tasks that own those keys, and gets back their totals.
A word that fills the corpus thus costs one entry a batch, and every count covers all documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.llm.text import SPACED, mix, word_hashes
from roamledger.sources.store import new_run_dir

#: Text of one batch, and of the corpus for each task that owns keys.
BATCH_BYTES = 12 << 20
OWNER_BYTES = 12 << 20
#: The token that ends every document, and that the first word of one follows.
END = np.uint64(0)
#: Roles of documents: scored only, counted, and counted in the end but held out while weights are learned.
SCORED, COUNTED, TUNED = 0, 1, 2
LEVELS = 40


@dataclass(frozen=True)
class Interpolation:
    """``weights``: a row for each frequency level of the token before; columns: pair, word, even share."""

    tokens: int
    words: int
    weights: np.ndarray


def _batches(docs: DataFrame, batch_bytes: int) -> DataFrame:
    """Rows of up to ``batch_bytes`` of text, each of documents of one role; texts are kept compressed."""
    def gather(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, made = TaskContext.get().partitionId(), 0
        ids, texts, size = {}, {}, {}

        def row(role: int) -> pd.DataFrame:
            nonlocal made
            made += 1
            return pd.DataFrame({"batch": [(task << 32) + made], "role": [role], "size": [size.pop(role)],
                                 "ids": [ids.pop(role)],
                                 "texts": [zlib.compress(b"\n".join(texts.pop(role)), 1)]})

        for p in parts:
            for i, role, text in zip(p.id, p.role, p.text):
                text = (text or b"").translate(SPACED)
                ids.setdefault(role, []).append(i)
                texts.setdefault(role, []).append(text)
                size[role] = size.get(role, 0) + len(text) + 100
                if size[role] >= batch_bytes:
                    yield row(role)
        for role in list(ids):
            yield row(role)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(gather, f"batch long, role int, size long, ids array<{kind}>, texts binary")


def _tokens(texts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The batch's tokens, after one END before all, and where each document ends among them."""
    docs = [np.append(word_hashes(t), END) for t in zlib.decompress(texts).split(b"\n")]
    return np.concatenate([[END], *docs]).astype(np.uint64), np.cumsum([len(d) for d in docs])


def _pairs(tokens: np.ndarray) -> np.ndarray:
    return mix(tokens[:-1] * np.uint64(0x9E3779B97F4A7C15) + tokens[1:] + np.uint64(1))


def _owned(keys: np.ndarray, owners: int) -> np.ndarray:
    """Where the keys of each owner begin among sorted keys; owners have equal ranges of hashes."""
    return np.searchsorted(keys, np.arange(owners, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // owners))


def _totals(batches: DataFrame, owners: int) -> DataFrame:
    """For each batch, kind of key (0 word, 1 pair) and owner, in order of the batch's sorted distinct keys:
    ``total`` of all counted documents, and for a held-out batch ``rest``, the same without held-out ones.

    Batch -1 has the sums: its ``total`` holds the tokens and distinct keys of one kind and owner.
    """
    def send(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in rows:
            for batch, role, texts in zip(p.batch, p.role, p.texts):
                tokens, _ = _tokens(texts)
                for kind, keys in ((0, tokens[1:]), (1, _pairs(tokens))):
                    keys, n = np.unique(keys, return_counts=True)
                    at = [*_owned(keys, owners), len(keys)]
                    # owners without a key get no row, so rows never outnumber the keys
                    parts = [(o, i, j) for o, (i, j) in enumerate(zip(at, at[1:])) if i < j]
                    yield pd.DataFrame({
                        "batch": batch, "role": role, "kind": kind, "owner": [o for o, _, _ in parts],
                        "keys": [keys[i:j].tobytes() for _, i, j in parts],
                        "n": [zlib.compress(n[i:j].astype(np.uint32).tobytes(), 1) if role != SCORED else b""
                              for _, i, j in parts]})

    def add_up(p: pd.DataFrame) -> pd.DataFrame:
        keys = [np.frombuffer(k, np.uint64) for k in p["keys"]]
        distinct = np.unique(np.concatenate(keys))
        at = [np.searchsorted(distinct, k) for k in keys]
        total, held = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        for role, i, n in zip(p.role, at, p.n):
            if role != SCORED:
                n = np.frombuffer(zlib.decompress(n), np.uint32)
                total[i] += n
                if role == TUNED:
                    held[i] += n
        packed = lambda x: zlib.compress(x.tobytes(), 1)
        rows = [(b, packed(total[i]), packed((total - held)[i]) if role == TUNED else None)
                for b, role, i in zip(p.batch, p.role, at)]
        rows.append((-1, packed(np.array([total.sum(), (total > 0).sum(), (total - held).sum()])), None))
        return pd.DataFrame(rows, columns=["batch", "total", "rest"]).assign(kind=p.kind[0], owner=p.owner[0])

    sent = batches.select("batch", "role", "texts").mapInPandas(
        send, "batch long, role int, kind int, owner int, keys binary, n binary")
    return sent.groupBy("kind", "owner").applyInPandas(
        add_up, "batch long, total binary, rest binary, kind int, owner int")


def _counts(tokens: np.ndarray, totals: pd.DataFrame, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token of a batch the counts of it, of the token before, and of the two in a row."""
    found = []
    for kind, keys in ((0, tokens), (1, _pairs(tokens))):
        own = totals[totals.kind == kind].sort_values("owner")
        n = np.concatenate([np.frombuffer(zlib.decompress(b), np.int64) for b in own[column]])
        found.append(n[np.unique(keys, return_inverse=True)[1]])
    word, pair = found
    return word[1:], word[:-1], pair


def _level(before: np.ndarray) -> np.ndarray:
    """The frequency level of a token before: 0 if never seen, then one for each doubling."""
    return np.minimum(np.ceil(np.log2(before + 1.0)), LEVELS - 1).astype(np.int64)


def _shares(word: np.ndarray, before: np.ndarray, pair: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    return pair / np.maximum(before, 1), word / max(tokens, 1)


def _learn_weights(seen: pd.DataFrame, words: int, rounds: int = 50) -> np.ndarray:
    """Mixture weights by level from how often held-out tokens had which shares (in steps of 1/8 octave)."""
    weights = np.tile([0.3, 0.6, 0.1], (LEVELS, 1))
    if seen.empty:
        return weights
    level, n = seen.level.to_numpy(), seen.n.to_numpy(float)
    share = np.stack([np.where(seen[c] < 0, 0, 2.0 ** (-seen[c] / 8.0)) for c in ("pair", "word")]
                     + [np.full(len(seen), 1 / (words + 1))], 1)
    for _ in range(rounds):
        part = share * weights[level]
        part *= (n / part.sum(1))[:, None]
        # one made-up token for each weight keeps all of them above 0 at levels with little to learn from
        mass = np.stack([np.bincount(level, part[:, k], LEVELS) for k in range(3)], 1) + 1 / 3
        weights = mass / mass.sum(1, keepdims=True)
    return weights


def chances(word: np.ndarray, before: np.ndarray, pair: np.ndarray, model: Interpolation) -> np.ndarray:
    """The model's probability of each token, from the counts of it, of the token before, and of both in a row."""
    by_pair, by_word = _shares(word, before, pair, model.tokens)
    w = model.weights[_level(before)]
    mixed = w[:, 0] * by_pair + w[:, 1] * by_word + w[:, 2] / (model.words + 1)
    # weights of shares that don't exist (a token before that was never seen, nothing learned) go to the others
    return mixed / (w[:, 2] + w[:, 0] * (before > 0) + w[:, 1] * (model.tokens > 0))


class ScoredCorpus:
    """The result of ``score_corpus``: ``scores``, and the fitted ``model``."""

    def __init__(self, scores: DataFrame, model: Interpolation):
        self.scores, self.model = scores, model


def score_corpus(docs: DataFrame, learn_from: str, text_col: str = "text", id_col: str = "doc_id",
                 tune_every: int = 10, add: float = 0.1, batch_bytes: int = BATCH_BYTES,
                 owner_bytes: int = OWNER_BYTES) -> ScoredCorpus:
    """Scores every document by a model of the documents for which the boolean column ``learn_from`` holds.

    One in ``tune_every`` of these (by hash of the id) is held out while the weights are learned, and counted
    afterwards. ``scores`` has a row for each row of ``docs``: ``id_col``, ``n_tokens``, ``n_known`` (tokens that
    the learned documents have), ``base_score`` (log10 by word counts alone, with ``add`` added to each) and
    ``score`` (log10 by the model). A null text is empty; an empty text is its end alone. With nothing to
    learn from, every token has the even share.
    """
    spark = docs.sparkSession
    tuned = F.pmod(F.xxhash64(id_col, F.lit("tune")), F.lit(tune_every)) == 0
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
                       F.when(F.coalesce(F.col(learn_from), F.lit(False)), F.when(tuned, TUNED).otherwise(COUNTED))
                       .otherwise(SCORED).alias("role"))
    folder = new_run_dir(spark, "lm")
    _batches(rows, batch_bytes).write.parquet(f"{folder}/batches")
    batches = spark.read.parquet(f"{folder}/batches")
    size = batches.agg(F.sum("size")).first()[0] or 0
    _totals(batches, -(-size // owner_bytes) or 1).write.parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")

    sums = [np.frombuffer(zlib.decompress(r.total), np.int64) for r in totals.where("batch = -1 and kind = 0").collect()]
    tokens, words, kept = (int(x) for x in np.sum(sums, 0)) if sums else (0, 0, 0)

    def observe(_, b: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        word, before, pair = _counts(_tokens(b.texts[0])[0], t, "rest")
        steps = [np.where(s > 0, np.rint(-8 * np.log2(np.maximum(s, 1e-30))), -1).astype(np.int64)
                 for s in _shares(word, before, pair, kept)]
        seen, n = np.unique(np.stack([_level(before), *steps], 1), axis=0, return_counts=True)
        return pd.DataFrame(seen, columns=["level", "pair", "word"]).assign(n=n)

    seen = (batches.where(F.col("role") == TUNED).groupBy("batch")
            .cogroup(totals.where("rest is not null").groupBy("batch"))
            .applyInPandas(observe, "level long, pair long, word long, n long")
            .groupBy("level", "pair", "word").agg(F.sum("n").alias("n")).toPandas())
    model = Interpolation(tokens, words, _learn_weights(seen, words))

    def score(_, b: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        found, ends = _tokens(b.texts[0])
        word, before, pair = _counts(found, t, "total")
        base = np.log10((word + add) / (model.tokens + add * (model.words + 1)))
        starts = np.concatenate([[0], ends[:-1]])
        total = lambda x: np.add.reduceat(x, starts)
        return pd.DataFrame({"id": list(b.ids[0]), "n_tokens": ends - starts, "n_known": total((word > 0).astype(np.int64)),
                             "base_score": total(base), "score": total(np.log10(chances(word, before, pair, model)))})

    kind = docs.schema[id_col].dataType.simpleString()
    scores = (batches.groupBy("batch").cogroup(totals.where("batch >= 0").groupBy("batch"))
              .applyInPandas(score, f"id {kind}, n_tokens long, n_known long, base_score double, score double"))
    return ScoredCorpus(scores.withColumnRenamed("id", id_col), model)
