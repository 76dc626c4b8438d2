"""Recovers the SKU of orders whose SKU is missing or unusable from orders with a similar product name.

Names are compared by the words they share, rare words counting more. Only names that share one of their rarest words
can be similar enough, so an index of these words finds all similar pairs without comparing every name with every other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamledger import config
from roamledger.operators.clean import canonical_sku
from roamledger.sources.store import checkpointed

#: Similarities closer than this are equal.
CLOSE = 1e-9


def name_words(name: Column) -> Column:
    """The distinct words of a product name in order, in lower case; null if it has none."""
    words = F.array_sort(F.array_distinct(F.filter(F.split(F.lower(name), r"(?U)\s+"), lambda w: w != "")))
    return F.when(F.size(words) > 0, words)


def _sum(words: Column) -> Column:
    return F.aggregate(words, F.lit(0.0), lambda total, w: total + w["weight"])


def _weighted(names: DataFrame, weights: DataFrame, count: Column, similarity: float) -> DataFrame:
    """``name`` with its ``words`` by falling weight, their ``total``, the words with a digit, and ``rare``: the first
    words, of which two names share one if they are similar enough."""
    unseen = F.log(count + 2.0)
    each = names.select("name", F.explode("name").alias("word")).join(weights, "word", "left")
    words = each.groupBy("name").agg(F.reverse(F.array_sort(F.collect_list(F.struct(F.coalesce("weight", unseen).alias("weight"), "word")))).alias("words"))
    words = words.withColumn("total", _sum(F.col("words"))).withColumn("digits", F.filter("name", lambda w: w.rlike("[0-9]")))
    rest = lambda i: _sum(F.slice("words", i + 1, F.size("words")))
    rare = F.filter("words", lambda w, i: rest(i) >= F.col("total") * similarity - CLOSE)
    return words.withColumn("rare", F.transform(rare, lambda w: w["word"]))


def recover_skus(orders: DataFrame, similarity: float = 0.8, valid_prefixes: Sequence[str] = config.VALID_ORDER_SKU_PREFIXES) -> DataFrame:
    """(``source_file``, ``row_no``, ``product_name``, ``sku``, ``similarity``) for each export row without a usable SKU.

    Two names' similarity is the weight of the words they share, by that of the words of either. It must reach
    ``similarity``, and the words with a digit (days, sizes) must be the same. Of the most similar names, the SKU on most
    of their rows is taken, then the smallest. Without a similar name, or without a name, both columns are null.
    """
    usable = F.coalesce(reduce(or_, [canonical_sku("sku", []).startswith(p) for p in valid_prefixes]), F.lit(False))
    rows = orders.select("source_file", "row_no", "product_name", name_words(F.col("product_name")).alias("name"),
                         canonical_sku("sku").alias("sku"), usable.alias("usable"))
    known = checkpointed(rows.filter("usable and name is not null").groupBy("name", "sku").agg(F.count(F.lit(1)).alias("rows")))
    lost = rows.filter("not usable").drop("sku", "usable")
    names = known.select("name").distinct()
    count = names.count()
    weights = names.select(F.explode("name").alias("word")).groupBy("word").agg(F.log((count + 2.0) / (F.count(F.lit(1)) + 1.0)).alias("weight"))

    asked = _weighted(lost.filter("name is not null").select("name").distinct(), weights, F.lit(count), similarity)
    stored = _weighted(names, weights, F.lit(count), similarity)
    index = lambda df, side: df.select(F.struct("name", "words", "total").alias(side), "digits", F.explode("rare").alias("word"))
    met = index(asked, "a").join(index(stored, "b"), ["digits", "word"]).select("a", "b").distinct()
    shared = _sum(F.filter("a.words", lambda w: F.array_contains(F.col("b.name"), w["word"])))
    alike = met.withColumn("similarity", shared / (F.col("a.total") + F.col("b.total") - shared)).filter(F.col("similarity") >= similarity - CLOSE)
    alike = checkpointed(alike.select(F.col("a.name").alias("name"), F.col("b.name").alias("other"), "similarity"))
    best = alike.groupBy("name").agg(F.max("similarity").alias("best"))
    votes = alike.join(best, "name").filter(F.col("similarity") >= F.col("best") - CLOSE).join(
        known.withColumnRenamed("name", "other"), "other").groupBy("name", "best", "sku").agg(F.sum("rows").alias("rows"))
    chosen = votes.groupBy("name", F.col("best").alias("similarity")).agg(F.min(F.struct(-F.col("rows"), "sku")).alias("first"))
    return lost.join(chosen, "name", "left").select("source_file", "row_no", "product_name", F.col("first.sku").alias("sku"), "similarity")
