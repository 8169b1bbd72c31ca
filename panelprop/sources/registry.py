"""Model artifacts and registry tables on shared storage.

A registered version is a folder holding the fitted preprocessing (JSON),
the MLlib classifier and the calibration parameters; the version table and
the alias-event table are append-only Parquet tables. Everything is written
with Spark, so the root can be any path the cluster can reach.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprop.operators.models import ClassifierSpec, FittedClassifier, load_classifier
from panelprop.operators.preprocess import FeatureMatrixModel

VERSION_SCHEMA = (
    "model_name string, version bigint, run_id string, registered_at timestamp, test_log_loss double, "
    "test_roc_auc double, test_auprc double, test_auprc_baseline double, test_auprc_lift double, test_brier double"
)
ALIAS_SCHEMA = "model_name string, version bigint, alias string, action string, event_time timestamp"


@dataclass
class CalibratedModel:
    """Preprocessing, classifier and calibration of one version: Platt's (a, b),
    an isotonic fit, or none."""

    prep: FeatureMatrixModel
    classifier: FittedClassifier
    platt: tuple[float, float] | None = None
    isotonic: IsotonicRegressionModel | None = None

    def score(self, df: DataFrame, out: str = "predicted_probabilities") -> DataFrame:
        scored = self.classifier.score(self.prep.transform(df, "_features"), features="_features", out="_raw")
        if self.isotonic is not None:
            scored = self.isotonic.setFeaturesCol("_raw").setPredictionCol("_calibrated").transform(scored)
            prob = F.col("_calibrated")
        elif self.platt is None:
            prob = F.col("_raw")
        else:
            a, b = self.platt
            prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) * F.col("_raw") + F.lit(b))))
        return scored.withColumn(out, prob).drop("_features", "_raw", "_proba", "_calibrated")

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"prep": json.loads(self.prep.to_json()), "spec": {"kind": self.classifier.spec.kind, "params": self.classifier.spec.params}, "platt": self.platt, "isotonic": self.isotonic is not None}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").parquet(f"{path}/meta")
        self.classifier.save(f"{path}/classifier")
        if self.isotonic is not None:
            self.isotonic.write().overwrite().save(f"{path}/isotonic")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "CalibratedModel":
        meta = json.loads(spark.read.parquet(f"{path}/meta").first().meta)
        prep = FeatureMatrixModel(**meta["prep"])
        spec = ClassifierSpec(meta["spec"]["kind"], meta["spec"]["params"])
        platt = tuple(meta["platt"]) if meta["platt"] is not None else None
        isotonic = IsotonicRegressionModel.load(f"{path}/isotonic") if meta.get("isotonic") else None
        return CalibratedModel(prep, load_classifier(f"{path}/classifier", spec), platt, isotonic)


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str, seed_versions: DataFrame | None = None, seed_events: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        if seed_versions is not None:
            seed_versions.select(*[c.split()[0] for c in VERSION_SCHEMA.split(", ")]).write.mode("overwrite").parquet(f"{self.root}/model_versions")
        if seed_events is not None:
            seed_events.select("model_name", "version", "alias", "action", "event_time").write.mode("overwrite").parquet(f"{self.root}/alias_events")

    def _table(self, name: str, schema: str) -> DataFrame:
        """A registry table; empty if it was never written. Other read errors are raised."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def versions(self) -> DataFrame:
        return self._table("model_versions", VERSION_SCHEMA)

    def events(self) -> DataFrame:
        return self._table("alias_events", ALIAS_SCHEMA)

    def artifact_path(self, model_name: str, version: int) -> str:
        return f"{self.root}/artifacts/{model_name}/v{version}"

    def register(self, model_name: str, model: CalibratedModel, run_id: str, metrics: dict) -> int:
        """Save the artifacts, append a version row and set it as Challenger."""
        latest = self.versions().where(F.col("model_name") == model_name).agg(F.max("version")).first()[0]
        version = int(latest or 0) + 1
        model.save(self.spark, self.artifact_path(model_name, version))
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = [(model_name, version, run_id, now, *[metrics.get(k) for k in (
            "test_log_loss", "test_roc_auc", "test_auprc", "test_auprc_baseline", "test_auprc_lift", "test_brier")])]
        self.spark.createDataFrame(row, VERSION_SCHEMA).write.mode("append").parquet(f"{self.root}/model_versions")
        self.append_events(self.spark.createDataFrame([(model_name, version, "Challenger", "set", now)], ALIAS_SCHEMA))
        return version

    def append_events(self, events: DataFrame) -> None:
        events.select("model_name", "version", "alias", "action", "event_time").write.mode("append").parquet(f"{self.root}/alias_events")

    def load(self, model_name: str, version: int) -> CalibratedModel:
        return CalibratedModel.load(self.spark, self.artifact_path(model_name, version))
