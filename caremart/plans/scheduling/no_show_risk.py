"""No-show risk prediction, used to target appointment reminders."""

from __future__ import annotations

import logging
import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremart.functions.dates import MICROS_PER_DAY, truncate_to_day, epoch_micros
from caremart.operators.frames import literal_table
from caremart.operators.joins import join_aggregate
from caremart.plans.vocabulary import ATTENDED, MISSED
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.storage import materialize
from caremart.time_window import TimestampLike, TimeWindow

log = logging.getLogger(__name__)

RISK_SCORES = Table("fact_no_show_risk")
MODEL_RUNS = Table("audit_no_show_model")

# Lead time thresholds at which the model can learn a change in slope (knot) or level (step).
# Very long lead times are often data entry errors or recurring bookings.
LEAD_DAYS_KNOT = 60
LEAD_DAYS_STEP = 90
# Pseudo-counts that smooth each patient's history, so that a single no-show does not dominate.
ASSUMED_MISSED, ASSUMED_ATTENDED = 1, 4
# Floating-point sums across tasks vary slightly between runs; rounding keeps scores reproducible.
RISK_DECIMALS = 6


def no_show_risk_model(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    train_before: TimestampLike = "2024-03-01",
) -> DataFrame:
    """Train a logistic model on earlier appointments and score the later ones with it.

    The model is saved under ``models/`` in the warehouse and loaded back for scoring. Its location
    and its area under the ROC curve on the scored rows are appended to ``audit_no_show_model``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    appointments = Sources(spark, source_dir).table("appointments")
    examples = materialize(
        with_features(appointments).where(F.col("missed").isNotNull())
    )
    is_training = TimeWindow.of(end=train_before).holds("appointment_at")

    model_uri = (warehouse.root / "models" / f"no_show_risk-{uuid.uuid4().hex}").uri
    train(examples.where(is_training)).save(model_uri)
    scores = score(examples.where(~is_training), model_uri)
    scores = warehouse.replace(RISK_SCORES, scores, allow_empty=True)

    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="missed"
    )
    auc = None if scores.isEmpty() else evaluator.evaluate(scores)
    log.info("no-show model %s has an area under the ROC curve of %s", model_uri, auc)
    audit_rows = [(model_uri, str(train_before), auc)]
    schema = "model string, train_before string, area_under_roc double"
    warehouse.append(MODEL_RUNS, literal_table(spark, audit_rows, schema))
    return scores


def with_features(appointments: DataFrame) -> DataFrame:
    """Build point-in-time features and the ``missed`` label, which is null without an outcome.

    Attendance history only covers the days before each appointment.
    """
    labelled = appointments.withColumns(
        {
            "missed": F.when(F.col("status") == MISSED, 1).when(
                F.col("status") == ATTENDED, 0
            ),
            "day": truncate_to_day("appointment_at"),
        }
    )
    features = [
        F.zeroifnull(feature.cast("double"))
        for feature in _build_feature_columns().values()
    ]
    return join_aggregate(
        labelled, _compute_prior_attendance(labelled), ["patient_id", "day"]
    ).select(
        "appointment_id",
        "patient_id",
        "appointment_at",
        "missed",
        F.array(*features).alias("features"),
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit the model, adding one all-zero example per class so it works on very little data."""
    dummy_rows = [(label, [0.0] * len(_build_feature_columns())) for label in (0, 1)]
    training_data = examples.select("missed", "features").unionByName(
        literal_table(
            examples.sparkSession, dummy_rows, "missed int, features array<double>"
        )
    )
    return LogisticRegression(labelCol="missed", regParam=0.01).fit(
        _vectorise_features(training_data)
    )


def score(examples: DataFrame, model_uri: str) -> DataFrame:
    """Predict each appointment's no-show probability using a saved model."""
    predictions = LogisticRegressionModel.load(model_uri).transform(
        _vectorise_features(examples)
    )
    risk = F.round(vector_to_array(F.col("probability"))[1], RISK_DECIMALS)
    return predictions.select(
        "appointment_id", "patient_id", "missed", risk.alias("risk")
    )


def _build_feature_columns() -> dict[str, Column]:
    lead_micros = epoch_micros(F.col("appointment_at")) - epoch_micros(
        F.col("assigned_at")
    )
    lead_days = lead_micros / MICROS_PER_DAY
    smoothed_missed = F.zeroifnull("missed_before") + ASSUMED_MISSED
    smoothed_attended = F.zeroifnull("attended_before") + ASSUMED_ATTENDED
    return {
        "lead_days": lead_days,
        "log_lead_hours": F.asinh(lead_days * 24),
        "days_past_the_bend": F.greatest(lead_days - LEAD_DAYS_KNOT, F.lit(0)),
        "days_up_to_the_bend": F.when(
            lead_days > 0, F.least(lead_days, F.lit(LEAD_DAYS_KNOT))
        ),
        "lead_past_the_step": lead_days > LEAD_DAYS_STEP,
        "lead_unknown": lead_days.isNull() | (lead_days < 0),
        "remote": F.col("is_telemedicine"),
        "log_odds_of_missing_so_far": F.round(
            F.log(smoothed_missed / smoothed_attended), 1
        ),
    }


def _compute_prior_attendance(appointments: DataFrame) -> DataFrame:
    """Count each patient's missed and attended appointments before each day.

    Pre-aggregating by day limits each window partition to one row per calendar day.
    """
    daily_counts = appointments.groupBy("patient_id", "day").agg(
        F.sum("missed").alias("missed"), F.sum(1 - F.col("missed")).alias("attended")
    )
    prior_days_window = (
        Window.partitionBy("patient_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_counts.select(
        "patient_id",
        "day",
        F.sum("missed").over(prior_days_window).alias("missed_before"),
        F.sum("attended").over(prior_days_window).alias("attended_before"),
    )


def _vectorise_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.col("features")))
