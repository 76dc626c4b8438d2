"""Jobs over a folder of document tables: each takes (spark, data_dir) and returns one result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamledger.llm import collocations, cotraining, decontamination, exact_dedup, language_id, lm_score, packing
from roamledger.llm import permutation_index, secret_ledger, sequence_lengths, simhash, toxicity, virtual_slots, whitening
from roamledger.llm.sampling import fold
from roamledger.sources.store import new_run_dir
from roamledger.sources.tables import read_table

SHARDS = 40


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three in four; the fourth is held out to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held = fold("doc_id", 4) == 2
    model = language_id.fit_language_model(docs.where(~held))
    return language_id.predict_languages(docs, model).withColumn("held_out", held).select(
        "doc_id", "held_out", "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality, learned from the labels of four in five documents."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held = fold("doc_id", 5) == 0
    model = cotraining.fit_quality_model(docs.where(~held), labels.where(~held))
    scores = cotraining.score_quality(docs, model).withColumn("held_out", held)
    return scores.select("doc_id", "held_out", "text_score", "page_score", "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """All documents in shards of near equal size, with each one's position in its shard.

    With the same ``store_dir`` on each run, the stored slot map is edited, so that few documents change their shard.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    slot_map = virtual_slots.SlotMap(spark, store_dir or new_run_dir(spark, "shards"))
    placed = virtual_slots.assign_shards(docs, slot_map, ["doc_id"], "size", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four in five documents."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held = fold("doc_id", 5) == 0
    model = toxicity.fit_toxicity_model(docs.where(~held), labels.where(~held))
    scores = toxicity.score_toxicity(docs, model).withColumn("held_out", held)
    return scores.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    docs, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    found = decontamination.find_passages(docs.select("doc_id", "text"), benchmark).select("doc_id", "found.*")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"), "spans", "items")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the smallest id of its group of near copies."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document under a model of nine in ten documents."""
    held = fold("doc_id", 10) == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (~held).alias("learn"))
    done = lm_score.score_corpus(docs, "learn")
    return done.scores.select("doc_id", held.alias("held_out"), "n_tokens", "n_known",
                              F.lit(done.model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of several lengths."""
    return packing.pack_sequences(read_table(spark, data_dir, "documents"))


def sequence_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padding and cost of training sequences of several lengths, to choose those that packing may use."""
    return sequence_lengths.compare_lengths(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Where each document holds passwords, access keys and long hexadecimal strings.

    With the same ``store_dir`` on each run, only texts that no run has seen are scanned.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ledger = secret_ledger.Ledger(spark, store_dir or new_run_dir(spark, "secrets"))
    found = secret_ledger.scan_secrets(docs, ledger)
    of = lambda rule: F.size(F.filter("found", lambda f: f["rule"] == rule)).cast("long").alias(f"n_{rule}")
    spans = F.array_join(F.transform("found", lambda f: F.concat_ws(":", f["rule"], f["start"], f["end"])), ",")
    return found.select("doc_id", of("assign"), of("access"), of("hex"), F.sha2(spans, 256).alias("base_sha256"),
                        spans.alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return permutation_index.search(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def phrases_that_stick(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.collocations(read_table(spark, data_dir, "documents").select("text", "lang"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's whitened coordinates on the four main components of the distinct vectors."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    return whitening.whiten(vectors, model).select(
        "vec_id", "component", F.lit(model.rows).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"),
        "whitened", "explained", F.lit(model.identity_error).alias("identity_error"))
