"""Evaluation of the stored trip score table against the labelled export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.classes import score_columns
from tripcast.operators import metrics as M
from tripcast.plans.sampling import labelled_visits
from tripcast.sources.scans import read_trip_scores


def scored_visits(spark: SparkSession, base: str) -> DataFrame:
    """Stored scores joined to the true class; repeated rows count once, unlabelled visits drop out."""
    scores = read_trip_scores(spark, base).dropDuplicates(["visit_number"])
    table = scores.select("visit_number", F.array(*score_columns()).alias("probabilities"))
    return table.join(labelled_visits(spark, base), "visit_number").select(
        "visit_number", "trip_type", "probabilities")


def accuracy(spark: SparkSession, base: str) -> DataFrame:
    return M.accuracy(scored_visits(spark, base))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return M.confusion_matrix(scored_visits(spark, base))


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    return M.classification_report(scored_visits(spark, base))


def log_loss(spark: SparkSession, base: str) -> DataFrame:
    return M.log_loss(scored_visits(spark, base))


def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    return M.roc_curve(scored_visits(spark, base))


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return M.roc_auc(scored_visits(spark, base))
