"""Language identification in two steps: the language family, then one-versus-one linear SVMs within it.

Related languages share most of their letter patterns, so one flat classifier spends its capacity on
the easy distinctions. Here a softmax model picks the family, and a support vector machine for each
pair of languages of that family votes on the language.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamledger.llm.sampling import balanced_priority, lowest
from roamledger.llm.text import BLOCK, LETTERS

#: Families of common languages by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "bg", "pl", "cs", "sk", "sl", "hr", "sr"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "uz"],
    "austronesian": ["id", "ms", "jv", "tl"],
}
UNDETERMINED = "und"
DIM = 4096


@dataclass(frozen=True)
class LanguageModel:
    """Weights over hashed byte n-grams. ``pairs``: (language, other language, weights, bias, slope)."""

    families: list[list[str]]
    family_weights: np.ndarray
    pairs: list[tuple[str, str, np.ndarray, float, float]]


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def letter_grams(text: str) -> np.ndarray:
    """Unit vector of the square roots of hashed byte 2-gram and 3-gram counts of the whole text."""
    a = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(LETTERS) + b" ", np.uint8)
    counts = np.zeros(DIM)
    for at in range(0, len(a) - 2, BLOCK):
        x = a[at: at + BLOCK + 2].astype(np.uint32)
        two = x[:-2] * np.uint32(0x9E3779B1) + x[1:-1] * np.uint32(0x85EBCA77)
        for h in (two, two + x[2:] * np.uint32(0xC2B2AE3D)):
            counts += np.bincount((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(20), minlength=DIM)
    counts = np.sqrt(counts)
    return (counts / (np.linalg.norm(counts) or 1)).astype(np.float32)


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                       sample_rows: int = 4000, families: dict[str, list[str]] = FAMILIES) -> LanguageModel:
    """Learns the languages of ``lang_col`` from at most ``sample_rows`` rows, evenly by language.

    Rows with a null language, a null text or no letter teach nothing. Without any row to learn from,
    the model answers ``und`` for every text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("label"))
    rows = rows.where(F.col("text").rlike(r"\p{L}"))

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"label": b.label, "priority": b.priority,
                                "x": [zlib.compress(letter_grams(t).astype(np.float16).tobytes(), 1) for t in b.text]})

    picked = balanced_priority(rows, "label", ["id"], sample_rows).select("text", "label", "priority")
    sample = lowest(picked.mapInPandas(grams, "label string, priority double, x binary"), sample_rows).toPandas()
    if sample.empty:
        return LanguageModel([], np.zeros((DIM, 0), np.float32), [])
    x = np.empty((len(sample), DIM), np.float32)
    for row, packed in zip(x, sample.x):
        row[:] = np.frombuffer(zlib.decompress(packed), np.float16)
    label = sample.label.to_numpy(str)
    of = {lang: f for f, langs in families.items() for lang in langs}
    groups: dict[str, list[str]] = {}
    for lang in sorted(set(label)):
        groups.setdefault(of.get(lang, lang), []).append(lang)
    family = np.array([list(groups).index(of.get(lang, lang)) for lang in label])
    pairs = []
    for langs in groups.values():
        for a, b in combinations(langs, 2):
            pairs.append((a, b, *_fit_svm(x, (label == a).astype(np.float32) - (label == b))))
    return LanguageModel(list(groups.values()), _fit_softmax(x, family, len(groups)), pairs)


def _fit_softmax(x: np.ndarray, y: np.ndarray, classes: int, steps: int = 120, rate: float = 16.0) -> np.ndarray:
    """Gradient descent with momentum on the mean log loss; classes weigh the same."""
    w, v = np.zeros((x.shape[1], classes), np.float32), 0.0
    target = np.eye(classes, dtype=np.float32)[y]
    weight = (1 / np.maximum(target.sum(0), 1) / classes)[y][:, None]
    for _ in range(steps):
        v = 0.9 * v - rate * (x.T @ ((_softmax(x @ w) - target) * weight) + 1e-5 * w)
        w = w + v
    return w.astype(np.float32)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _fit_svm(x: np.ndarray, y: np.ndarray, steps: int = 4000, reg: float = 1e-4) -> tuple[np.ndarray, float, float]:
    """Averaged stochastic subgradient descent on the hinge loss; also the slope of its probability.

    Rows of ``x`` whose ``y`` is 0 take no part.
    """
    rng = np.random.default_rng(0)
    w, mean, b, mean_b = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32), 0.0, 0.0
    sides = [np.flatnonzero(y > 0), np.flatnonzero(y < 0)]
    for t in range(1, steps + 1):
        i = np.concatenate([rng.choice(s, 16) for s in sides])
        wrong = i[y[i] * (x[i] @ w + b) < 1]
        rate = 1 / (reg * (t + 1000))
        w = w * np.float32(1 - rate * reg) + np.float32(rate / 32) * (y[wrong] @ x[wrong])
        b += rate / 32 * 0.01 * float(y[wrong].sum())
        if t > steps // 2:
            mean, mean_b = mean + w, mean_b + b
    w, b = mean / (steps - steps // 2), mean_b / (steps - steps // 2)
    margin = (y * (x @ w + b))[y != 0]
    slope = min((0.5, 1.0, 2.0, 4.0, 8.0), key=lambda k: float(np.logaddexp(0, -k * margin).mean()))
    return w, b, slope


def identify(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The language of a text and how sure the model is: the family's probability times the language's."""
    if not model.families or not has_letter(text):
        return UNDETERMINED, 0.0
    x = letter_grams(text)
    chance = _softmax(x @ model.family_weights)
    langs = model.families[int(chance.argmax())]
    votes = {lang: [0, 0.0] for lang in langs}
    for a, b, w, bias, slope in model.pairs:
        if a in votes and b in votes:
            p = float(1 / (1 + np.exp(-slope * (float(x @ w) + bias))))
            for lang, q in ((a, p), (b, 1 - p)):
                votes[lang][0] += q >= 0.5
                votes[lang][1] += q / (len(langs) - 1)
    best = max(langs, key=lambda lang: votes[lang])
    return best, float(chance.max()) * (votes[best][1] if len(langs) > 1 else 1.0)


def language_of(model: LanguageModel, text: Column) -> Column:
    """struct<lang string, score double> for each text.

    Null texts and texts without a letter get ``und`` with score 0. Equal texts get equal results.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([identify(t, model) for t in texts], columns=["lang", "score"])

    return predict.asNondeterministic()(text)


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                      id_col: str = "doc_id") -> DataFrame:
    """One row (``id_col``, ``lang_pred``, ``score``) for each row of ``docs``, repeated rows included."""
    found = docs.select(F.col(id_col), language_of(model, F.col(text_col)).alias("found"))
    return found.select(id_col, F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
