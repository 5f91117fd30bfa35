"""Splits, folds, subsamples and class rebalancing of the labelled visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import sampling as S
from tripcast.plans import _load


def labelled_visits(spark: SparkSession, base: str) -> DataFrame:
    return (_load.train_lines(spark, base).groupBy("visit_number")
            .agg(F.min("trip_type").alias("trip_type")))


def holdout_split(spark: SparkSession, base: str) -> DataFrame:
    return S.holdout_split(labelled_visits(spark, base))


def stratified_folds(spark: SparkSession, base: str) -> DataFrame:
    return S.stratified_folds(labelled_visits(spark, base))


def tuning_subsample(spark: SparkSession, base: str) -> DataFrame:
    return S.tuning_subsample(labelled_visits(spark, base))


def random_undersample(spark: SparkSession, base: str) -> DataFrame:
    return S.random_undersample(labelled_visits(spark, base))


def random_oversample(spark: SparkSession, base: str) -> DataFrame:
    return S.random_oversample(labelled_visits(spark, base))
