"""The utilisation-model flow: facts -> package scores -> grid SKU scores, and its jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roamledger.operators import model
from roamledger.plans.ledger import Ledger
from roamledger.sources.store import checkpointed


class Scoring:
    """Lazily built model tables over one ledger."""

    def __init__(self, ledger: Ledger, days_by_dest: dict | None = None):
        self.led = ledger
        self.days_by_dest = days_by_dest

    @cached_property
    def model_input(self) -> DataFrame:
        # checkpointed once: every model table below starts from it, so the usage chain runs once
        return checkpointed(model.model_input(self.led.facts, self.led.catalog))

    @cached_property
    def calibration(self) -> DataFrame:
        return checkpointed(model.calibrate(self.model_input))

    @cached_property
    def package_scores(self) -> DataFrame:
        return model.package_scores(self.model_input)

    @cached_property
    def targets(self) -> DataFrame:
        return checkpointed(model.cohort_targets(self.package_scores))

    @cached_property
    def grid(self) -> DataFrame:
        return checkpointed(model.sku_grid(self.targets, self.led.destinations, days_by_dest=self.days_by_dest))

    @cached_property
    def pools(self) -> DataFrame:
        return checkpointed(model.score_pools(self.targets, self.led.destinations))

    @cached_property
    def nearest(self) -> DataFrame:
        return checkpointed(model.nearest_duration(self.grid, self.targets, self.led.destinations))

    @cached_property
    def imputed(self) -> DataFrame:
        return checkpointed(model.impute_scores(self.grid, self.pools, self.nearest, self.led.destinations))

    @cached_property
    def blended(self) -> DataFrame:
        return checkpointed(model.blend_prior(self.imputed, self.calibration))

    @cached_property
    def isotonic(self) -> DataFrame:
        return model.isotonic_scores(self.blended, self.grid)


def _scoring(spark: SparkSession, data_dir: str) -> Scoring:
    return Scoring(Ledger(spark, data_dir))


def usage_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model type and quota: median GB per active day, median activity and SIMs."""
    return _scoring(spark, data_dir).calibration


def package_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per observed package: shrunken P50/P75 usage ratio and blended score."""
    return _scoring(spark, data_dir).package_scores


def package_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package scores from approximate percentiles (bounded-memory sketches)."""
    s = _scoring(spark, data_dir)
    return model.package_scores(s.model_input, counted=True).select("package", "sims", "score")


def cohort_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package scores with cohort median, known destinations only."""
    return _scoring(spark, data_dir).targets


def sku_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every destination x quota x days SKU of the price book."""
    return _scoring(spark, data_dir).grid


def score_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact, regional and global score pools (long form)."""
    return _scoring(spark, data_dir).pools


def nearest_duration_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid SKU: the known package of nearest duration for the same quota."""
    return _scoring(spark, data_dir).nearest


def sku_score_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid SKU: score, evidence source, confidence and sample."""
    return _scoring(spark, data_dir).imputed


def prior_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid SKU: score blended with its feasibility prior."""
    return _scoring(spark, data_dir).blended


def isotonic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid SKU: blended score made monotone in days."""
    return _scoring(spark, data_dir).isotonic


def utilisation_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole model run: every grid SKU with its final score, source, confidence and sample."""
    s = _scoring(spark, data_dir)
    return s.isotonic.join(s.imputed.select("sku", "source", "confidence", "sample"), "sku")
