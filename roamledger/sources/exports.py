"""Raw export files: text tables whose columns are known by position, with each row's own file and line."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roamledger.sources.store import path_exists

#: Zero-based column positions of each feed's fields; the header row's names vary between exports and aren't used.
EXPORT_LAYOUTS: dict[str, dict[str, int]] = {
    "usage": {"sim_id": 3, "area": 6, "usage_kb": 8, "ts": 9},
    "subscription": {"package": 5, "sim_id": 8, "status": 9, "start_ts": 14, "end_ts": 15},
    "order": {
        "channel": 0, "status": 2, "invoice": 3, "order_ts": 7, "product_type": 11,
        "sku": 13, "product_name": 14, "price": 17, "sim_id": 19,
    },
    "shopee": {"invoice": 0, "status": 3, "sku": 14, "revenue": 17},
    "tokopedia": {"invoice": 0, "sku": 6, "revenue": 11},
}
#: Feeds that may have no files yet.
OPTIONAL_FEEDS = ("shopee", "tokopedia")


def scan_exports(spark: SparkSession, folder: str, layout: Mapping[str, int], required: bool = True) -> DataFrame:
    """The rows of all CSV files in ``folder``, as text, with ``source_file`` and the 1-based ``row_no`` in it.

    Text stays as it is, line breaks and quotes included; empty text is null. Every file is read by one task, which
    keeps its lines in order. A missing folder is an error, or an empty table if the feed isn't ``required``.
    """
    names = list(layout)
    if not path_exists(spark, folder):
        if required:
            raise FileNotFoundError(f"no export files at {folder}")
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in [*names, "source_file"]) + ", row_no long")
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(max(layout.values()) + 1)])
    raw = (spark.read.schema(schema).option("header", True).option("enforceSchema", True).option("multiLine", True)
           .option("escape", '"').csv(folder))
    # the name as Spark gives it is that of a link, with spaces and the like in %-form
    file = F.url_decode(F.regexp_replace("_metadata.file_name", r"\+", "%2B"))
    raw = raw.withColumn("source_file", file).withColumn("_at", F.monotonically_increasing_id())
    row_no = F.row_number().over(Window.partitionBy("source_file").orderBy("_at")).cast("long")
    return raw.select(*[F.nullif(F.col(f"c{layout[c]}"), F.lit("")).alias(c) for c in names], "source_file",
                      row_no.alias("row_no"))


def scan_feeds(spark: SparkSession, root: str, layouts: Mapping[str, Mapping[str, int]] = EXPORT_LAYOUTS) -> DataFrame:
    """All rows of all feeds under ``root``/<feed>: ``feed``, ``source_file`` and the ``fields`` in the layout's order."""
    out = None
    for feed, layout in layouts.items():
        rows = scan_exports(spark, f"{root}/{feed}", layout, feed not in OPTIONAL_FEEDS).select(
            F.lit(feed).alias("feed"), "source_file", F.array(*layout).alias("fields"))
        out = rows if out is None else out.union(rows)
    return out
