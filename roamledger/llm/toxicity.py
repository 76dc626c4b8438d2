"""Toxicity scores from a small convolutional network over hashed word embeddings.

Filters of several widths slide over the words of the whole text, each keeps its strongest response
(max pooling), and a logistic layer weighs them. The network is trained in numpy on a bounded sample;
scoring runs in the tasks. Each language gets its own decision threshold, because one cut-off for all
languages favours those with the most labels. All labelled documents that the network did not learn from
set the thresholds. The language is judged from common words of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamledger.llm.sampling import balanced_priority, lowest
from roamledger.llm.text import ALNUM, word_hash, word_hashes
from roamledger.sources.store import checkpointed

#: Common words that tell languages apart. Texts without any of them share one more threshold.
COMMON_WORDS = {
    "en": ["the", "and", "of", "that", "is", "was", "with", "for"],
    "de": ["der", "die", "und", "das", "nicht", "mit", "von", "ist"],
    "fr": ["les", "des", "est", "dans", "une", "pour", "du", "et"],
    "es": ["el", "los", "las", "una", "por", "con", "del", "y"],
    "it": ["il", "che", "di", "della", "per", "non", "sono", "gli"],
    "pt": ["os", "um", "uma", "do", "da", "em", "não", "para"],
    "nl": ["het", "een", "van", "niet", "zijn", "voor", "ook", "dat"],
}
BUCKET_BITS = 20
WIDTHS = (1, 2, 3)
FILTERS = 6
DIM = 8
#: Outputs of labelled documents are counted in steps of 1 / STEPS, up to FAR either way.
STEPS, FAR = 64, 30


@dataclass
class ToxicityModel:
    """``slot`` maps a word's hash bucket to its row in the embeddings; row 0 is every rarer word."""

    slot: np.ndarray
    embedding: np.ndarray
    filters: list[np.ndarray]  # for each width: (width, DIM, FILTERS)
    shift: list[np.ndarray]
    out: np.ndarray
    bias: float
    thresholds: np.ndarray  # by language of COMMON_WORDS, the last for none


def _words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode("utf-8", "replace").translate(ALNUM))


_common = {}


def _language(words: np.ndarray) -> int:
    """The language with most common words in the text; ties go to the first, none to the last slot."""
    if not _common:
        pairs = sorted((word_hash(w), i) for i, ws in enumerate(COMMON_WORDS.values()) for w in ws)
        _common["hash"], _common["lang"] = np.array([p[0] for p in pairs], np.uint64), np.array([p[1] for p in pairs])
    at = np.minimum(np.searchsorted(_common["hash"], words), len(_common["hash"]) - 1)
    votes = np.bincount(_common["lang"][at[_common["hash"][at] == words]], minlength=len(COMMON_WORDS))
    return int(votes.argmax()) if votes.any() else len(COMMON_WORDS)


def _buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                       label_col: str = "toxic", sample_rows: int = 8000, sample_bytes: int = 256 << 20,
                       min_docs: int = 3, epochs: int = 6) -> ToxicityModel | None:
    """Trains on at most ``sample_rows`` labelled documents, as many toxic ones as others if there are, and sets
    the thresholds on all other labelled documents. The sample is made of whole texts and ends before their words take
    more than ``sample_bytes`` (4 for each word), which bounds the memory for training.

    A document with several labels counts as toxic if one of them says so; null labels and labels
    without a document teach nothing. Words of fewer than ``min_docs`` sampled documents share one
    embedding, so the network can't learn single documents by heart. Returns None if the sample lacks
    toxic or other documents.
    """
    truth = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where("id is not null and label is not null").groupBy("id").agg(F.max("label").alias("label")))
    picked = lowest(balanced_priority(truth, "label", ["id"], sample_rows), sample_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    kind = f"id {texts.schema['id'].dataType.simpleString()}"

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            words = [_words(t) for t in b.text]
            yield pd.DataFrame({"id": b.id, "label": b.label, "priority": b.priority,
                                "words": [_buckets(w).tobytes() for w in words]})

    # the sample has a fixed bound, so it is sent to the documents, which stay where they are
    sample = checkpointed(texts.join(F.broadcast(picked), "id").select("id", "text", "label", "priority")
                          .mapInPandas(hashed, f"{kind}, label int, priority double, words binary"))
    sizes = lowest(sample.select("id", "priority", F.octet_length("words").alias("size")), sample_rows).toPandas()
    fits = sizes.priority[sizes["size"].cumsum() <= sample_bytes]
    rows = lowest(sample.where(F.col("priority") <= float(fits.max() if len(fits) else -1)), sample_rows).toPandas()
    if rows.label.nunique() < 2:
        return None
    x = [np.frombuffer(b, np.int32) for b in rows.words]
    y = (rows.label.to_numpy() > 0).astype(np.float64)
    kept = np.arange(len(y)) % 5 == 0  # rows are in hash order; these are kept for the thresholds, like those not sampled
    model = _train([w for w, t in zip(x, kept) if not t], y[~kept], min_docs, epochs)

    def outputs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            words = [_words(t) for t in b.text]
            z = np.array([_logit(model, _buckets(w)) for w in words])
            yield pd.DataFrame({"id": b.id, "lang": [_language(w) for w in words],
                                "step": np.floor(np.clip(z, -FAR, FAR) * STEPS).astype(np.int32)})

    learned = docs.sparkSession.createDataFrame([(i,) for i in sorted(set(rows.id[~kept].tolist()))], kind)
    # texts are scored where they are, so that only numbers are sent to the labels
    scored = (texts.mapInPandas(outputs, f"{kind}, lang int, step int").join(truth, "id")
              .join(F.broadcast(learned.withColumn("learned", F.lit(True))), "id", "left"))
    counts = scored.groupBy("lang", "step", (F.col("label") > 0).alias("toxic"),
                            F.coalesce("learned", F.lit(False)).alias("learned")).agg(F.count("*").alias("n")).toPandas()
    overall = _threshold(counts, 0.0)
    model.thresholds = np.array([_threshold(counts[counts.lang == i], overall) for i in range(len(COMMON_WORDS) + 1)])
    return model


def _threshold(counts: pd.DataFrame, default: float) -> float:
    """The logit that splits toxic from other documents with the best F1, from the number ``n`` of documents by
    ``step``, ``toxic`` and ``learned``; ``default`` below 10 toxic ones that the network did not learn from.

    Those not learned from stand for all with the same label: the network learns from more toxic documents than
    their share, and without this weight the rest would hold too few.
    """
    new = counts[~counts.learned]
    toxic = new.toxic.to_numpy()
    if new.n[toxic].sum() < 10 or toxic.all():
        return default
    weight = [counts.n[counts.toxic == k].sum() / new.n[toxic == k].sum() for k in (False, True)]
    steps, at = np.unique(-new.step.to_numpy(), return_inverse=True)
    n = new.n.to_numpy() * np.where(toxic, weight[1], weight[0])
    hits, found = np.cumsum(np.bincount(at, n * toxic)), np.cumsum(np.bincount(at, n))
    best = int((2 * hits / (found + hits[-1])).argmax())
    low = -steps[best]
    below = -steps[best + 1] + 1 if best + 1 < len(steps) else low
    return float(low + below) / 2 / STEPS


def _train(x: list[np.ndarray], y: np.ndarray, min_docs: int, epochs: int, rate: float = 0.05) -> ToxicityModel:
    """Adagrad, one document at a time. Embeddings start at the words' log-odds, which max pooling needs
    to find the telling positions of long texts early."""
    rng = np.random.default_rng(0)
    seen = np.zeros((2, 1 << BUCKET_BITS))
    for words, label in zip(x, y):
        seen[int(label)][np.unique(words)] += 1
    kept = np.flatnonzero(seen.sum(0) >= min_docs)
    slot = np.zeros(1 << BUCKET_BITS, np.int32)
    slot[kept] = np.arange(1, len(kept) + 1)
    n = [max(1, (y == k).sum()) for k in (0, 1)]
    odds = np.log((seen[1][kept] + 0.5) / (n[1] + 1)) - np.log((seen[0][kept] + 0.5) / (n[0] + 1))
    e = np.zeros((len(kept) + 1, DIM))
    e[1:] = rng.normal(0, 0.05, (len(kept), DIM))
    e[1:, 0] = np.clip(odds, -4, 4) / 4
    filters = [rng.normal(0, 0.1, (w, DIM, FILTERS)) for w in WIDTHS]
    for f in filters:
        f[:, 0] += 1 / len(f)
    shift, out, bias = [np.zeros(FILTERS) for _ in WIDTHS], np.full((len(WIDTHS), FILTERS), 0.1), np.zeros(1)
    memory = {id(a): np.full(a.shape, 1e-2) for a in (e, *filters, *shift, out, bias)}
    each = np.arange(FILTERS)

    def step(a: np.ndarray, at, g: np.ndarray) -> None:
        m = memory[id(a)]
        np.add.at(m, at, g * g)
        np.add.at(a, at, -rate * g / np.sqrt(m[at]))

    weight = [len(y) / 2 / n[0], len(y) / 2 / n[1]]
    known = [np.concatenate([slot[w], np.zeros(max(WIDTHS), np.int32)]) for w in x]
    for _ in range(epochs):
        for i in rng.permutation(len(y)):
            words, peaks, pooled = known[i], [], np.zeros((len(WIDTHS), FILTERS))
            n_at = len(words) - max(WIDTHS) + 1
            for k, f in enumerate(filters):
                r = sum((e[words[j: j + n_at]] @ f[j]) for j in range(len(f))) + shift[k]
                peaks.append(r.argmax(0))
                pooled[k] = np.maximum(r[peaks[k], each], 0)
            z = float((pooled * out).sum() + bias[0])
            g = (1 / (1 + np.exp(-z)) - y[i]) * weight[int(y[i])]
            for k, f in enumerate(filters):
                gf = g * out[k] * (pooled[k] > 0)
                for j in range(len(f)):
                    at = words[peaks[k] + j]
                    ge = gf[:, None] * f[j].T
                    step(f, (j, slice(None)), e[at].T * gf)
                    step(e, at[at > 0], ge[at > 0])
                step(shift[k], slice(None), gf)
            step(out, slice(None), g * pooled)
            step(bias, slice(None), np.array([g]))
    return ToxicityModel(slot, e.astype(np.float32), [f.astype(np.float32) for f in filters],
                         [s.astype(np.float32) for s in shift], out.astype(np.float32), float(bias[0]), np.zeros(0))


def _logit(model: ToxicityModel, buckets: np.ndarray, block: int = 1 << 17) -> float:
    """The network's output for the whole text; long texts go through it in overlapping blocks."""
    words = np.concatenate([model.slot[buckets], np.zeros(max(WIDTHS), np.int32)])
    pooled = np.zeros((len(WIDTHS), FILTERS), np.float32)
    n = len(words) - max(WIDTHS) + 1
    for start in range(0, n, block):
        end = min(n, start + block)
        # a position whose words are all unknown gives the same response everywhere
        near = np.flatnonzero(words[start: end + max(WIDTHS) - 1])
        at = np.unique(np.concatenate([near[:0], *[near - j for j in range(max(WIDTHS))]]))
        at = start + at[(at >= 0) & (at < end - start)]
        for k, f in enumerate(model.filters):
            if len(at):
                r = sum(model.embedding[words[at + j]] @ f[j] for j in range(len(f)))
                pooled[k] = np.maximum(pooled[k], r.max(0) + model.shift[k])
            if len(at) < end - start:
                pooled[k] = np.maximum(pooled[k], model.shift[k])
    return float((pooled * model.out).sum() + model.bias)


def toxicity_of(model: ToxicityModel | None, text: Column) -> Column:
    """The toxicity of each text from 0 to 1; from 0.5 on, it is toxic by its language's threshold.

    A null text counts as empty. Equal texts get equal scores. Without a model every score is 0.
    """
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            words = _words(t)
            z = _logit(model, _buckets(words)) - model.thresholds[_language(words)]
            out.append(1 / (1 + np.exp(-np.clip(z, -30, 30))))
        return pd.Series(out, dtype="float64")

    return score.asNondeterministic()(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text",
                   id_col: str = "doc_id") -> DataFrame:
    """One row (``id_col``, ``score``) for each row of ``docs``, repeated rows included."""
    return docs.select(F.col(id_col), toxicity_of(model, F.col(text_col)).alias("score"))
