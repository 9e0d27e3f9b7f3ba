"""Predict the likely review decision of pending problem listings.

A random forest (Spark MLlib, trained and scored on the executors) learns from
audit rows that already carry a decision ('approved', 'updated' or
'rejected'). Features come only from the listing, its quality statuses and its
issue flags, never from the review columns, so a pending row is scored with
the same information a decided row was trained on.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.text import trim_spaces
from lotline.operators.review import APPROVED, PENDING, REJECTED, UPDATED
from lotline.schemas import FLAG_COLUMNS

LABELS = (APPROVED, UPDATED, REJECTED)
STATUS_COLUMNS = ["model_quality_status", "price_quality_status", "mileage_quality_status"]
CATEGORY_COLUMNS = STATUS_COLUMNS + ["title_status", "drivetrain", "fuel_type"]
SEED = 20240611
HASHED_FEATURES = 128


def _numeric(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(-1.0))


def features(audit: DataFrame) -> DataFrame:
    """Model inputs derived from listing, status and flag columns only."""
    derived = {
        "f_vin_null": F.col("vin").isNull().cast("double"),
        "f_vin_length": F.coalesce(F.length(trim_spaces("vin")).cast("double"), F.lit(-1.0)),
        "f_make_null": F.col("make").isNull().cast("double"),
        "f_model_length": F.coalesce(F.length(trim_spaces("model")).cast("double"), F.lit(-1.0)),
        "f_price": _numeric("listing_price"),
        "f_mileage": _numeric("mileage"),
        "f_year": _numeric("year"),
        "f_issues": sum((F.col(c) for c in FLAG_COLUMNS[1:]), F.col(FLAG_COLUMNS[0])).cast("double"),
    }
    for c in FLAG_COLUMNS:
        derived[f"f_{c}"] = F.col(c).cast("double")
    for c in CATEGORY_COLUMNS:
        derived[f"c_{c}"] = F.coalesce(F.col(c), F.lit("<null>"))
    return audit.withColumns(derived)


def _pipeline() -> Pipeline:
    """Categories are hashed to a fixed number of features, as some of them are free text."""
    hashed = FeatureHasher(inputCols=[f"c_{c}" for c in CATEGORY_COLUMNS], outputCol="categories", numFeatures=HASHED_FEATURES)
    numeric = ["f_vin_null", "f_vin_length", "f_make_null", "f_model_length", "f_price", "f_mileage",
               "f_year", "f_issues"] + [f"f_{c}" for c in FLAG_COLUMNS]
    assembler = VectorAssembler(inputCols=[*numeric, "categories"], outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=200, maxDepth=6, maxBins=64,
        minInstancesPerNode=5, featureSubsetStrategy="0.4", seed=SEED,
    )
    return Pipeline(stages=[hashed, assembler, forest])


def decided(audit: DataFrame) -> DataFrame:
    return audit.where(F.col("approval_status").isin(*LABELS))


def train(audit: DataFrame) -> PipelineModel:
    """Fit on audit rows with a decision in ``LABELS``."""
    label = F.array_position(F.array(*map(F.lit, LABELS)), F.col("approval_status")) - 1
    return _pipeline().fit(features(decided(audit)).withColumn("label", label.cast("double")))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """listing_id, predicted_status and confidence (the winning class probability)."""
    scored = model.transform(features(rows))
    return scored.select(
        "listing_id",
        F.get(F.array(*map(F.lit, LABELS)), F.col("prediction").cast("int")).alias("predicted_status"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def review_outcome_predictions(audit: DataFrame) -> DataFrame:
    """Predicted decisions for the audit queue's pending rows."""
    model = train(audit)
    return predict(model, audit.where(F.col("approval_status") == PENDING))


def holdout_accuracy(audit: DataFrame, holdout_modulus: int = 5) -> tuple[float, float, int]:
    """Retrain without decided rows whose listing_id is divisible by ``holdout_modulus``.

    Returns (accuracy on those rows, share of their most common label, rows).
    """
    rows = decided(audit)
    held = F.pmod(F.col("listing_id"), F.lit(holdout_modulus)) == 0
    model = train(rows.where(~held))
    test = rows.where(held)
    scored = predict(model, test).join(test.select("listing_id", "approval_status"), "listing_id")
    r = scored.agg(
        F.avg((F.col("predicted_status") == F.col("approval_status")).cast("double")).alias("acc"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    top = test.groupBy("approval_status").count().agg(F.max("count")).first()[0]
    return float(r["acc"] or 0.0), float(top or 0) / max(1, r["n"]), int(r["n"])
