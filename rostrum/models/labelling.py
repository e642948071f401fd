"""Predict a statement's missing type or executive from its text, and report accuracy on a held-out test set."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    min_by,
    struct,
    when,
)

from rostrum.functions.text import normalize_label
from rostrum.models.naive_bayes import NaiveBayes, weighted_mode
from rostrum.operators.skew import lookup_join
from rostrum.schema import STATEMENT_KEY
from rostrum.sources.filesystem import Folder
from rostrum.sources.workspace import materialize

# Labelled statements are held out when their day of the month is a multiple of this.
HELD_OUT_DAYS = 5


class LabellingResult(NamedTuple):
    """The ``predictions`` for held-out and unlabelled statements, and a one-row ``accuracy`` report."""

    predictions: DataFrame
    accuracy: DataFrame


def split_statements(rows: DataFrame, label_col: str, group_col: str) -> DataFrame:
    """Return one row per statement with the ``label`` and ``group`` of its first row and its split in ``role``.

    The split is ``train``, ``test`` or ``unlabelled``. The first row's id serves as the ``statement_id``.
    """
    first_row = min_by(
        struct(
            normalize_label(label_col).alias("label"),
            col(group_col).alias("group"),
            "date",
        ),
        "row_id",
    )
    statements = (
        rows.filter(col("url").isNotNull())
        .groupBy(*STATEMENT_KEY)
        .agg(F.min("row_id").alias("statement_id"), first_row.alias("first"))
    )
    role = (
        when(col("first.label").isNull(), "unlabelled")
        .when(dayofmonth("first.date") % HELD_OUT_DAYS == 0, "test")
        .otherwise("train")
    )
    return statements.select(
        *STATEMENT_KEY, "statement_id", role.alias("role"), "first.label", "first.group"
    )


def _fit_and_predict(
    statements: DataFrame, rows: DataFrame, model_folder: Folder
) -> DataFrame:
    is_training = col("role") == "train"
    NaiveBayes.fit(statements.filter(is_training), rows).save(model_folder)
    return NaiveBayes.load(model_folder).predict(statements.filter(~is_training), rows)


def _majority_label(statements: DataFrame, *keys: str) -> DataFrame:
    counts = statements.filter(col("role") == "train").groupBy(*keys, "label").count()
    return counts.groupBy(*keys).agg(
        weighted_mode("label", col("count")).alias("usual")
    )


def _evaluate_predictions(predictions: DataFrame) -> LabellingResult:
    """Compute test-set accuracy for the model (``predicted``) and the majority-class baseline (``usual``)."""
    materialized = materialize(predictions)
    accuracy = materialized.filter(col("role") == "test").agg(
        count("*").alias("n_test"),
        avg(col("predicted").eqNullSafe(col("label")).cast("int")).alias("accuracy"),
        avg(col("usual").eqNullSafe(col("label")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    return LabellingResult(
        materialized.select(*STATEMENT_KEY, "role", "label", "predicted"), accuracy
    )


def predict_types(rows: DataFrame, model_folder: Folder) -> LabellingResult:
    """Train and predict statement types per language. Languages with no training data get the global majority class."""
    statements = materialize(
        split_statements(
            rows.withColumn("language", normalize_label("language")), "type", "language"
        )
    )
    majority_label = _majority_label(statements).scalar()
    predictions = _fit_and_predict(statements, rows, model_folder).withColumn(
        "usual", majority_label
    )
    return _evaluate_predictions(
        predictions.withColumn("predicted", coalesce("predicted", "usual"))
    )


def predict_executives(rows: DataFrame, model_folder: Folder) -> LabellingResult:
    """Train and predict executives per file, so a statement is only attributed to an executive of its own country."""
    statements = materialize(split_statements(rows, "executive", "file_name"))
    predictions = _fit_and_predict(statements, rows, model_folder)
    return _evaluate_predictions(
        lookup_join(predictions, _majority_label(statements, "group"), ["group"])
    )
