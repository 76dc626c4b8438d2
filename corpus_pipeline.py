"""From raw documents to training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps with their own columns; the last
returns packed sequences. ``run`` writes each stage's result as Parquet and reads it back for the next one, so a
lost executor never sends the job back behind the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamledger.llm import decontamination, language_id, packing, secret_ledger, simhash
from roamledger.sources.store import new_run_dir
from roamledger.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text has a language; those without letters go.

    If no document tells its language, there is none to learn, and all with letters stay.
    """
    model = language_id.fit_language_model(docs)
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_language", language_id.language_of(model, F.col("text")))
    return found.where(F.col("_language.lang") != language_id.UNDETERMINED).drop("_language")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id."""
    # the text's hash tells rows apart that share an id; ids that are null come last
    key = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    keyed = docs.withColumn("_key", key)
    groups = simhash.near_duplicates(keyed, id_col="_key")
    first = groups.where(F.col("_key") == F.col("component_id")).select("_key").distinct()
    return keyed.join(first, "_key").dropDuplicates(["_key"]).drop("_key").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    found = decontamination.find_passages(docs, read_table(spark, data_dir, "benchmark"), out="_found")
    return found.where(F.size("_found.spans") == 0).drop("_found")


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    ledger = secret_ledger.Ledger(spark, new_run_dir(spark, "secrets"))
    found = secret_ledger.with_secrets(docs, ledger, out="_found", blob="_blob")
    clean = F.when(F.size("_found") > 0, secret_ledger.redacted(F.col("text"), F.col("_found"))).otherwise(F.col("text"))
    clean = found.withColumn("text", clean)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.when(F.size("_found") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return clean.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences that hold all words of all documents."""
    return packing.pack_sequences(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_copies),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequences of the documents in ``data_dir``, after all stages."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
