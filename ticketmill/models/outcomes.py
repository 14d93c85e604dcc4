"""Ticket outcome models: SLA breach risk and resolution time.

Both models are additive in the ticket's features. Feature values are hashed into a fixed-size
vector, so model size is independent of the number of customers or elements, and null or unseen
values contribute nothing.
"""

from datetime import datetime

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofweek, expm1, greatest, lit, log1p

from ticketmill.functions.measures import round_estimate
from ticketmill.functions.times import timestamp_ntz_literal
from ticketmill.operators.precedence import get_latest_tickets
from ticketmill.operators.reports import score_incidents
from ticketmill.schemas import GROUP
from ticketmill.session import materialize, scratch_space

_NUM_FEATURES = 2**16
_MAX_ITERATIONS = 20
# Regularization strength, as a pseudo-count of zero-effect tickets. Limits overfitting to rare values.
_PRIOR_TICKETS = 15.0

_RISK_FEATURES = ("priority", "inc_type", GROUP, "department_name", "weekday")
_DURATION_FEATURES = (
    "priority",
    "inc_type",
    "inc_category",
    "support_group",
    "assigned_organization",
    GROUP,
    "weekday",
)


def breach_risk(incidents: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the SLA breach probability of incidents created at or after ``cutoff``.

    Trains a logistic regression on earlier incidents. The returned ``breached`` column is the
    actual outcome, where known, and does not affect the prediction.
    """
    dataset = _with_weekday(incidents).withColumn("breached", ~col("sla_met"))
    is_training = col("creation_tstamp") < timestamp_ntz_literal(cutoff)
    predictions = _fit_and_predict(
        dataset.filter(is_training).withColumn("label", col("breached").cast("double")),
        dataset.filter(~is_training),
        _RISK_FEATURES,
        LogisticRegression(family="binomial"),
        vector_to_array("probability")[1],
    )
    return predictions.select(
        "incident_code", col("estimate").alias("breach_probability"), "breached"
    )


def resolution_estimate(closed_rows: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the resolution hours of tickets resolved at or after ``cutoff``.

    Trains on tickets resolved earlier. Durations are long-tailed and feature effects are
    multiplicative, so the regression target is ln(1 + hours).
    """
    resolved = score_incidents(get_latest_tickets(closed_rows)).filter(
        "time_to_resolution IS NOT NULL"
    )
    tickets = materialize(
        _with_weekday(resolved).select(
            "incident_code",
            *_DURATION_FEATURES,
            greatest("time_to_resolution", lit(0)).alias("actual_hours"),
            (col("resolution_tstamp") < timestamp_ntz_literal(cutoff)).alias("is_past"),
        )
    )
    predictions = _fit_and_predict(
        tickets.filter("is_past").withColumn("label", log1p("actual_hours")),
        tickets.filter("NOT is_past"),
        _DURATION_FEATURES,
        LinearRegression(solver="l-bfgs"),
        expm1(greatest("prediction", lit(0.0))),
    )
    return predictions.select(
        "incident_code",
        "priority",
        "actual_hours",
        col("estimate").alias("predicted_hours"),
    )


def _with_weekday(tickets: DataFrame) -> DataFrame:
    return tickets.withColumn("weekday", dayofweek("creation_tstamp").cast("string"))


def _fit_and_predict(
    training_df: DataFrame,
    scoring_df: DataFrame,
    feature_cols: tuple[str, ...],
    estimator: Estimator,
    prediction_expr: Column,
) -> DataFrame:
    """Fit on ``training_df`` and add an ``estimate`` column to ``scoring_df``.

    The estimate is null if no training row has a ``label``.
    """
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=_NUM_FEATURES
    )
    # A fitted model references its training session and cannot be serialized to tasks once an
    # Observation has been used in that session. Fit in an isolated session to avoid this.
    with scratch_space(training_df.sparkSession.newSession()) as scratch:
        # Aggregate tickets with identical features and label into one weighted example.
        examples = scratch.save(
            training_df.filter("label IS NOT NULL")
            .groupBy(*feature_cols, "label")
            .count()
        )
        num_tickets = examples.agg(F.sum("count")).first()[0]
        if not num_tickets:
            return scoring_df.withColumn("estimate", lit(None).cast("double"))
        estimator.setParams(
            weightCol="count",
            regParam=_PRIOR_TICKETS / num_tickets,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
        )
        model = estimator.fit(hasher.transform(examples))
    return model.transform(hasher.transform(scoring_df)).withColumn(
        "estimate", round_estimate(prediction_expr)
    )
