"""Release the final models for scoring elsewhere: all of them at once, and only if their stored forms predict the same."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators import models
from tabulon.plans import claims, signal
from tabulon.session import job_path, mark_complete
from tabulon.sources.staging import latest_version, new_version
from tabulon.sources.tables import table_path

DEFAULT_SEED = signal.DEFAULT_SEED


class ReleaseRejected(RuntimeError):
    """A stored model predicts otherwise than the fitted one; the earlier release stays in use."""


def _release_path(spark: SparkSession, data_dir: str, seed: int) -> str:
    return job_path(spark, "model_release", table_path(data_dir, signal.TABLE), table_path(data_dir, claims.TABLE), seed)


def _parts(name: str) -> list[str]:
    return ["gate", "severity"] if name == "two_part" else ["classifier"]


def _load(version: str, name: str) -> list[PipelineModel]:
    return [PipelineModel.load(f"{version}/{name}/{part}") for part in _parts(name)]


def released_models(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> dict[str, list[PipelineModel]]:
    """The models of the last release by name; ``two_part`` is a gate and a severity model. Empty before the first release."""
    version = latest_version(spark, _release_path(spark, data_dir, seed))
    return {name: _load(version, name) for name in [*signal.FAMILIES, "two_part"]} if version else {}


def compare_outputs(score, fitted: list[PipelineModel], loaded: list[PipelineModel], rows: DataFrame) -> DataFrame:
    """Rows, those where any output of the two differs, and the loaded model's mean prediction.

    ``score(*models, rows, keep)`` adds the outputs to the kept columns. Both score the same row in one pass.
    """
    first = score(*fitted, rows, rows.columns)
    outputs = [c for c in first.columns if c not in rows.columns]
    both = score(*loaded, first.withColumnsRenamed({c: f"fitted_{c}" for c in outputs}), [f"fitted_{c}" for c in outputs])
    same = F.lit(True)
    for c in outputs:
        same = same & F.col(c).eqNullSafe(F.col(f"fitted_{c}"))
    return both.agg(F.count("*").alias("test_rows"), F.count_if(~same).alias("changed_rows"), F.avg("prediction").alias("mean_prediction"))


def release(spark: SparkSession, path: str, fits: dict[str, tuple]) -> DataFrame:
    """Store models as the new version of the release at ``path``, load them back and compare; a difference fails the job.

    ``fits`` maps a name to (score, fitted models, test rows). The version counts once every model has passed.
    """
    version, report = new_version(path), None
    for name, (score, fitted, rows) in fits.items():
        for part, model in zip(_parts(name), fitted):
            model.save(f"{version}/{name}/{part}")
        checked = compare_outputs(score, fitted, _load(version, name), rows).select(F.lit(name).alias("model"), "*")
        report = checked if report is None else report.union(checked)
    found = report.collect()  # a row for each model
    changed = {r["model"]: r["changed_rows"] for r in found if r["changed_rows"]}
    if changed:
        raise ReleaseRejected(f"stored models predict otherwise; changed rows: {changed}")
    mark_complete(spark, version)
    return spark.createDataFrame(found, report.schema)


def model_release(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit the three event classifiers and the two-part claim model and release them together.

    Each is scored on its whole test split, as fitted and as stored. ``released_models`` reads the release.
    """
    train, test = signal.train_test(spark, data_dir, seed)
    prepared = models.prepare_training(models.binary_label(train, signal.EVENT_LABEL))
    fits = {family: (models.score_binary, [signal.fit_prepared(family, prepared, seed, signal.FINAL_PARAMS[family])[0]], test)
            for family in signal.FAMILIES}
    prepared.unpersist()
    history, held_out = claims.preparation_train_test(spark, data_dir, seed)
    two_part = [claims.fit_gate(history, seed, claims.GATE_PARAMS)[0], claims.fit_severity(history)[0]]
    fits["two_part"] = (models.two_part_predict, two_part, held_out)
    return release(spark, _release_path(spark, data_dir, seed), fits)
