"""Approximate nearest neighbours by a permutation index.

Vectors that see the same pivots in the same order are near each other. The index keeps, for each distinct
vector, its nearest pivots in order, and posts it under each of them. A query gathers the vectors on the lists
of its own pivots, ranks them by how far the pivots' places differ (Spearman's footrule), and computes exact
scores for the best ranked alone.

Long vectors can have a large inner product at a wide angle. So each indexed vector gets one more component that
makes all equally long, and queries get a zero there: then the smallest angle is the largest inner product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamledger.sources.store import checkpointed

PIVOTS = 256
PLACES = 64
#: Share of each part's vectors that get an exact score for a query; 1 is an exact search. A third of all vectors may
#: be near copies of one, which pivots can't tell apart, and directions spread evenly over many dimensions need a
#: quarter for 9 in 10 of the true neighbours. Clustered vectors do with far less.
RERANK = 0.4
#: Vectors from which each pivot is chosen.
CHOICE = 8
SHARD_ROWS = 16_384
QUERY_ROWS = 1024
#: Blocks of ``QUERY_ROWS`` queries that one task holds.
TASK_BLOCKS = 64


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null or empty, not zero, every component a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def even_length(x: np.ndarray, longest: float) -> np.ndarray:
    """The rows of ``x``, none longer than ``longest``, as unit vectors of one more dimension."""
    x = x / longest
    return np.column_stack([x, np.sqrt(np.maximum(0, 1 - np.square(x).sum(1)))])


def spread_out(x: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the unit vectors ``x``, each the farthest from those before it, so that near copies don't crowd them."""
    chosen, closest = [0], x @ x[0]
    while len(chosen) < min(n, len(x)):
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, x @ x[chosen[-1]])
    return x[chosen]


def nearest_pivots(x: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    """For each row of ``x`` the numbers of its nearest pivots by angle, nearest first."""
    near = x.astype(np.float32) @ pivots.T
    places = min(places, len(pivots))
    top = np.argpartition(-near, places - 1, axis=1)[:, :places]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1, kind="stable"), 1)


def footrule(postings: list[tuple[np.ndarray, np.ndarray]], query: np.ndarray, rows: int) -> np.ndarray:
    """The footrule distance of every indexed row to one query; a pivot that a row lacks counts as one past the end.

    Each list has the rows that know a pivot and the places it has with them. Rows on none of the query's lists
    keep the largest distance.
    """
    places = len(query)
    far = np.full(rows, places * (places + 1), np.int32)
    for place, pivot in enumerate(query):
        at, theirs = postings[pivot]
        far[at] -= 2 * places - place - theirs - np.abs(theirs - place)
    return far


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
           pivots: int = PIVOTS, places: int = PLACES, rerank: float = RERANK, shard_rows: int = SHARD_ROWS,
           query_rows: int = QUERY_ROWS, task_blocks: int = TASK_BLOCKS) -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` found vectors with the largest inner product for each query.

    A query's own id is no candidate. Ties go to the smaller id. Vectors that are null, zero, of another length than
    most or hold nulls or non-finite numbers take no part, and neither do null ids. Repeated rows count once.

    Every vector is indexed. The index is kept in parts of about ``shard_rows`` distinct vectors; each part computes
    exact scores for the ``rerank`` share of its vectors that rank best, 20 ``k`` at least.
    Equal vectors are indexed once, with their ``k`` + 1 smallest ids, which are all that ties can let through. Pivots
    come from a sample of fixed size. Queries are sent in blocks of about ``query_rows``. A task searches one part for
    about ``task_blocks`` of them, so its memory stays bounded; with more queries, each part goes to several tasks.
    """
    clean = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("x")
                                 ).where(F.col("id").isNotNull() & usable(F.col("x")))
    rows = clean(vectors).withColumn("same", F.xxhash64("x"))
    size = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    out = f"query_id long, rank int, {id_col} long, score double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], out)
    rows = rows.where(F.size("x") == size.n).dropDuplicates(["id"])
    first = F.row_number().over(Window.partitionBy("same", "x").orderBy("id"))
    few = rows.withColumn("n", first).where(F.col("n") <= k + 1)
    distinct = checkpointed(few.groupBy("same", "x").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, v: total + v * v))
    whole = distinct.agg(F.count("*").alias("n"), F.max(length).alias("longest")).first()
    shards = -(-whole.n // shard_rows)
    chosen = distinct.orderBy(F.xxhash64("same", F.lit("pivot"))).limit(CHOICE * pivots).select("x").collect()
    centre = spread_out(even_length(np.array([r.x for r in chosen]), whole.longest).astype(np.float32), pivots)

    asked = checkpointed(clean(queries).where(F.size("x") == size.n).dropDuplicates(["id"]))
    blocks = -(-asked.count() // query_rows) or 1
    blocked = asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list("id").alias("id"), F.flatten(F.collect_list("x")).alias("x"))

    turns = -(-blocks // task_blocks)
    index = (distinct.withColumn("shard", F.pmod("same", F.lit(shards)).cast("int"))
             .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))))
    tasks = (blocked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
             .withColumn("turn", F.pmod("block", F.lit(turns)).cast("int")))

    def find(_, part: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        if part.empty or blocks.empty:
            return pd.DataFrame(columns=["query_id", id_col, "score"])
        ids = part.ids.to_numpy()
        x = np.stack(part.x.to_numpy())
        single, longest = x.astype(np.float32), np.linalg.norm(x, axis=1).max()
        most = max(20 * k, int(rerank * len(x)))
        known = nearest_pivots(even_length(x, whole.longest), centre, places)
        at, place = np.divmod(np.arange(known.size), known.shape[1])
        order = np.argsort(known.ravel(), kind="stable")
        ends = np.searchsorted(known.ravel()[order], np.arange(len(centre) + 1))
        postings = [(at[order[i:j]], place[order[i:j]]) for i, j in zip(ends, ends[1:])]
        found = []
        for block in blocks.itertuples():
            q = np.asarray(block.x).reshape(len(block.id), -1)
            for query, v, near in zip(block.id, q, nearest_pivots(q, centre[:, :-1], places)):
                far = footrule(postings, near, len(x))
                best = np.argpartition(far, most)[:most] if len(far) > most else np.arange(len(far))
                if len(best) > k + 1:  # single precision leaves out those that can't be among the k
                    rough = single[best] @ v.astype(np.float32)
                    least = np.partition(rough, -k - 1)[-k - 1] - 1e-5 * longest * np.linalg.norm(v)
                    best = best[rough >= least]
                scores = (x[best] * v).sum(1)
                hits = sorted((-s, i) for s, b in zip(scores.tolist(), best) for i in ids[b] if i != query)[:k]
                found += [(query, i, -s) for s, i in hits]
        return pd.DataFrame(found, columns=["query_id", id_col, "score"])

    found = index.groupBy("shard", "turn").cogroup(tasks.groupBy("shard", "turn")).applyInPandas(
        find, f"query_id long, {id_col} long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", id_col, "score"))
