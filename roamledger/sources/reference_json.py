"""Reference tables kept as JSON objects: one entry per row, under the row's key.

Keys that start with '_' hold notes about the file and are no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DESTINATION = ("patterns array<string>, `group` string, region string, region_group string, regions array<string>, "
               "force_include boolean")


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """(``position``, ``key``, ``value``) of each entry of the JSON object at ``path``, in its order; values as text."""
    whole = spark.read.text(path, wholetext=True)
    entries = F.map_entries(F.from_json("value", "map<string,string>"))
    rows = F.filter(entries, lambda e: ~e["key"].startswith("_"))
    return whole.select(F.posexplode(rows).alias("position", "e")).select("position", "e.key", "e.value")


def read_destinations(spark: SparkSession, path: str) -> DataFrame:
    """The destination map. Left-out fields take their usual values: region group OTHER, the region as the only one, and
    not forced into the grid."""
    d = read_keyed(spark, path).withColumn("d", F.from_json("value", DESTINATION))
    return d.select(
        F.col("key").alias("dest"), "position", "d.patterns", F.col("d.group").alias("grp"), "d.region",
        F.coalesce("d.region_group", F.lit("OTHER")).alias("region_group"),
        F.coalesce("d.regions", F.array("d.region")).alias("regions"),
        F.coalesce("d.force_include", F.lit(False)).alias("force_include"))


def read_pairs(spark: SparkSession, path: str, key: str, value: str, kind: str = "string") -> DataFrame:
    """A table of two columns from a flat JSON object, such as network codes, rates or aliases."""
    return read_keyed(spark, path).select(F.col("key").alias(key), F.col("value").cast(kind).alias(value))
