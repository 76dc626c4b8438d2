"""Document quality by co-training on two views: what a text looks like, and what is known about its page.

Few documents have a label. Each view's classifier labels unlabelled documents for the other view, which then learns
from them, over several rounds. They come from the whole corpus, and only those count that the classifier is certain
of; one that knows no more than the share of good documents hands over nothing. Both are calibrated on labelled
documents that neither learned from, and in the end their evidence is added up.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.llm.sampling import balanced_priority, lowest
from roamledger.llm.text import BLOCK
from roamledger.sources.store import checkpointed

TEXT_DIM, PAGE_DIM = 1024, 512
#: Gain in log-likelihood from which a view counts as knowing something (a likelihood-ratio test at 5%).
EVIDENCE = 1.92
#: Classes of bytes for text patterns: letters by case, digits, other bytes as themselves.
_KINDS = bytes(
    97 if 97 <= b <= 122 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else 97 if b > 127 else b for b in range(256))


@dataclass(frozen=True)
class QualityModel:
    """Weights of each view, with (slope, shift) that turn its output into log-odds beyond the ``prior``."""

    text: np.ndarray
    page: np.ndarray
    calibration: list[tuple[float, float]]
    prior: float


def text_view(text: str | None) -> np.ndarray:
    """Shares of three-character patterns (by kind of character), and how varied words and lines are."""
    raw = (text or "").encode("utf-8", "replace")
    out = np.zeros(TEXT_DIM)
    a = np.frombuffer(b"\n" + raw.translate(_KINDS) + b"\n", np.uint8)
    for at in range(0, len(a) - 2, BLOCK):
        x = a[at: at + BLOCK + 2].astype(np.uint32)
        h = (x[:-2] * np.uint32(0x9E3779B1)) ^ (x[1:-1] * np.uint32(0x85EBCA77)) ^ (x[2:] * np.uint32(0xC2B2AE3D))
        out += np.bincount((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(22), minlength=TEXT_DIM)
    out = np.sqrt(out / max(1, out.sum()))
    words, lines = raw.split(), raw.split(b"\n")
    varied = [len(set(words)) / max(1, len(words)), len(set(lines)) / len(lines), min(1.0, len(words) / 1000)]
    return np.concatenate([out, varied, [1.0]])


def page_view(values: Sequence) -> np.ndarray:
    """One hashed feature for each metadata value; numbers count by their order of magnitude."""
    out = np.zeros(PAGE_DIM + 1)
    for k, v in enumerate(values):
        if isinstance(v, (int, float, np.number)) and v == v:
            v = int(np.log2(abs(v) + 1) * 2)
        out[zlib.crc32(f"{k}={v}".encode("utf-8", "replace")) % PAGE_DIM] += 1
    out[-1] = 1
    return out


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray, reg: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Logistic regression by accelerated gradient descent; both labels weigh the same."""
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y <= 0).sum()))
    rate = 4 / (np.square(x).sum(1) * weight).sum()
    w = v = np.zeros(x.shape[1])
    for t in range(steps):
        ahead = w + t / (t + 3) * (w - v)
        v, w = w, ahead - rate * (x.T @ ((_sigmoid(x @ ahead) - y) * weight) + reg * ahead)
    return w


def _calibrate(z: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Platt scaling: the slope and shift that make log-odds of a classifier's outputs.

    The slope is the best of a fixed range, so that a few documents can't make it claim certainty. It is 0 if the
    outputs tell no more than the share of good documents does.
    """
    def loss(slope: float, shift: float) -> float:
        return float(np.logaddexp(0, np.where(y > 0, -1, 1) * (slope * z + shift)).sum())

    def shift_for(slope: float) -> float:
        low, high = -30.0, 30.0
        for _ in range(40):  # the shift at which the mean chance is the share of good documents
            mid = (low + high) / 2
            low, high = (low, mid) if _sigmoid(slope * z + mid).sum() > y.sum() else (mid, high)
        return low

    nothing = 0.0, shift_for(0.0)
    best = min(((k, shift_for(k)) for k in (0.1, 0.2, 0.4, 0.6, 0.8, 1.0, 1.5, 2.0)), key=lambda ks: loss(*ks))
    return best if loss(*nothing) - loss(*best) > EVIDENCE else nothing


def _bounds(fit: tuple[float, float], prior: float, certainty: float) -> tuple[float, float]:
    """The outputs up to which a calibrated view is certain of a bad document, and from which of a good one."""
    slope, shift = fit
    if slope <= 0:  # it does no better than the share of good documents
        return -np.inf, np.inf
    limit = _log_odds(certainty)
    return (-limit - prior - shift) / slope, (limit - prior - shift) / slope


def _log_odds(p: float) -> float:
    return float(np.log(p / (1 - p)))


def _calibrated(views: Sequence[np.ndarray], y: np.ndarray, weights: Sequence[np.ndarray]) -> list[tuple[float, float]]:
    """For each view, the slope and shift that turn its output into log-odds beyond those of ``y`` as a whole."""
    base = _log_odds((y.sum() + 1) / (len(y) + 2))
    return [(slope, shift - base) for slope, shift in (_calibrate(v @ w, y) for v, w in zip(views, weights))]


def co_train(views: list[np.ndarray], y: np.ndarray, tune: tuple[list[np.ndarray], np.ndarray], surest: Callable[..., list[np.ndarray]],
             count: int, share: float, certainty: float = 0.9, rounds: int = 5) -> list[np.ndarray]:
    """Weights of both views. In each round, each hands the other up to ``count`` documents that it is certain of.

    ``tune`` (views and labels) calibrates the views; a document is handed over only if its chance of being good, or
    bad, is at least ``certainty``. ``share`` of them are good, as in all documents, if enough are certain.
    ``surest(weights, view, bad, good, low, high)`` finds the bad ones with an output up to ``low`` and the good ones
    from ``high`` on, among those without a label that it hasn't given before. It returns what the other view sees of
    both, as two arrays.
    """
    sets = [(v, y) for v in views]
    good = int(round(count * share))
    prior = _log_odds(min(max(share, 1e-4), 1 - 1e-4))
    for _ in range(rounds if count else 0):
        weights = [_fit(*s) for s in sets]
        handed = 0
        for k, fit in enumerate(_calibrated(*tune, weights)):
            low, high = _bounds(fit, prior, certainty)
            if np.isinf(low):
                continue
            found = surest(weights, k, count - good, good, low, high)
            x, known = sets[1 - k]
            for label, part in enumerate(found):
                if len(part):
                    x, known = np.concatenate([x, part]), np.append(known, np.full(len(part), float(label)))
                    handed += len(part)
            sets[1 - k] = x, known
        if not handed:
            return weights
    return [_fit(*s) for s in sets]


def _packed(x: np.ndarray) -> bytes:
    """The entries of ``x`` other than 0, with their places."""
    at = np.flatnonzero(x)
    return at.astype("<u2").tobytes() + x[at].astype("<f2").tobytes()


def _unpacked(data: Sequence[bytes], size: int) -> np.ndarray:
    out = np.zeros((len(data), size))
    for row, b in zip(out, data):
        row[np.frombuffer(b, "<u2", len(b) // 4)] = np.frombuffer(b, "<f2", offset=len(b) // 2)
    return out


def _unlabelled(rows: DataFrame, truth: DataFrame) -> DataFrame:
    """(``copy``, ``x``): both views of all ``rows`` (id, text, page) whose id has no label. Copies count once.

    Texts are parsed here, once; what is stored of each is a fraction of its size.
    """
    def views(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"id": b.id, "copy": b["copy"], "x": [
                _packed(np.concatenate([text_view(t), page_view(_values(p))])) for t, p in zip(b.text, b.page)]})

    kind = rows.schema["id"].dataType.simpleString()
    seen = rows.select(F.col("id").cast("string"), F.xxhash64("text", "page").alias("copy"), "text", "page").mapInPandas(
        views, "id string, copy long, x binary").withColumn("id", F.col("id").cast(kind))
    return checkpointed(seen.join(truth, "id", "left_anti").groupBy("copy").agg(F.first("x").alias("x")))


def _surest_of(unlabelled: DataFrame) -> Callable[..., list[np.ndarray]]:
    """``surest`` of ``co_train`` over all documents that ``_unlabelled`` returns."""
    size = TEXT_DIM + 4 + PAGE_DIM + 1
    taken: set[int] = set()
    last: dict = {}

    def outputs(weights: list[np.ndarray]) -> DataFrame:
        both = np.zeros((size, 2))
        both[: TEXT_DIM + 4, 0], both[TEXT_DIM + 4:, 1] = weights

        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                for at in range(0, len(b), 1024):
                    z = _unpacked(b.x.iloc[at: at + 1024], size) @ both
                    yield pd.DataFrame({"copy": b["copy"].iloc[at: at + 1024].to_numpy(), "z0": z[:, 0], "z1": z[:, 1]})

        return checkpointed(unlabelled.mapInPandas(score, "copy long, z0 double, z1 double"))

    def surest(weights: list[np.ndarray], view: int, bad: int, good: int, low: float, high: float) -> list[np.ndarray]:
        if last.get("weights") is not weights:
            last.update(weights=weights, scored=outputs(weights))
        z, picked = F.col(f"z{view}"), []
        for label, (order, certain, n) in enumerate(((z.asc(), z <= low, bad), (z.desc(), z >= high, good))):
            best = last["scored"].where(certain).orderBy(order, "copy").limit(n + len(taken)).select("copy").collect()
            new = [r[0] for r in best if r[0] not in taken][:n]
            taken.update(new)
            picked += [(copy, label, i) for i, copy in enumerate(new)]
        place = unlabelled.sparkSession.createDataFrame(picked, "copy long, label int, place int")
        got = unlabelled.join(F.broadcast(place), "copy").toPandas().sort_values("place")
        other = slice(TEXT_DIM + 4, None) if view == 0 else slice(TEXT_DIM + 4)
        return [_unpacked(got.x[got.label == label], size)[:, other] for label in (0, 1)]

    return surest


def fit_quality_model(docs: DataFrame, labels: DataFrame, page_cols: Sequence[str] = ("lang", "source", "n_chars"),
                      text_col: str = "text", id_col: str = "doc_id", label_col: str = "quality",
                      sample_rows: int = 4000, exchanged: int = 200, certainty: float = 0.9) -> QualityModel | None:
    """Fits on at most ``sample_rows`` labelled documents, and on those of all others that a view is certain of.

    In each round a view hands over up to ``exchanged`` documents, or one in twenty if there are few, all with a
    calibrated chance of at least ``certainty``.

    A document with several labels counts as good only if all say so; null labels teach nothing. Returns
    None if the sample lacks good or bad documents.
    """
    truth = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where("id is not null and label is not null").groupBy("id").agg(F.min("label").alias("label")))
    share = truth.agg(F.avg(F.when(F.col("label") > 0, 1.0).otherwise(0.0))).first()[0]
    picked = lowest(balanced_priority(truth, "label", ["id"], sample_rows), sample_rows)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.struct(*[F.col(c) for c in page_cols]).alias("page"))

    def views(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = [np.concatenate([text_view(t), page_view(_values(p))]).astype(np.float16).tobytes()
                 for t, p in zip(b.text, b.page)]
            yield pd.DataFrame({"label": b.label, "priority": b.priority, "x": x})

    def sample(df: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        df = df.select("text", "page", "label", "priority").mapInPandas(views, "label int, priority double, x binary")
        got = lowest(df, size).toPandas()
        x = np.stack([np.frombuffer(b, np.float16) for b in got.x]).astype(float) if len(got) else np.zeros((0, 1))
        return x[:, : TEXT_DIM + 4], x[:, TEXT_DIM + 4:], (got.label.to_numpy() > 0).astype(float)

    # the labelled sample has a fixed bound, so it is sent to the documents, which stay where they are
    text, page, y = sample(rows.join(F.broadcast(picked), "id"), sample_rows)
    if len(set(y)) < 2:
        return None
    tune = np.arange(len(y)) % 5 == 0
    if len(set(y[tune])) < 2 or len(set(y[~tune])) < 2:
        tune = np.zeros(len(y), bool)
    held = tune if tune.any() else ~tune
    others = _unlabelled(rows, truth)
    checked = [text[held], page[held]], y[held]
    weights = co_train([text[~tune], page[~tune]], y[~tune], checked, _surest_of(others), min(exchanged, others.count() // 20), share, certainty)
    return QualityModel(*weights, _calibrated(*checked, weights), _log_odds(min(max(share, 1e-4), 1 - 1e-4)))


def _values(page) -> list:
    return list(page.values()) if isinstance(page, dict) else list(page)


def score_quality(docs: DataFrame, model: QualityModel | None, page_cols: Sequence[str] = ("lang", "source", "n_chars"),
                  text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(``id_col``, ``text_score``, ``page_score``, ``score``) for each row of ``docs``: chances of good quality.

    Null texts and null metadata are values like any other. Without a model all scores are 0.5.
    """
    @F.pandas_udf("text_score double, page_score double, score double")
    def score(texts: pd.Series, pages: pd.DataFrame) -> pd.DataFrame:
        if model is None:
            return pd.DataFrame(0.5, index=texts.index, columns=["text_score", "page_score", "score"])
        more = [[a * float(x @ w) + b for x in xs] for xs, w, (a, b) in
                zip((map(text_view, texts), map(page_view, pages.itertuples(index=False, name=None))),
                    (model.text, model.page), model.calibration)]
        t, p = np.array(more[0]), np.array(more[1])
        return pd.DataFrame({"text_score": _sigmoid(t + model.prior), "page_score": _sigmoid(p + model.prior),
                             "score": _sigmoid(t + p + model.prior)})

    made = score.asNondeterministic()(F.col(text_col), F.struct(*[F.col(c) for c in page_cols]))
    return docs.select(F.col(id_col), made.alias("s")).select(id_col, "s.*")
