"""Readers for the stored input tables.

Every table lives as ``<base_dir>/<name>.parquet``. Readers select only the
columns an operator needs, so Catalyst prunes the Parquet scan and pushes
filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLIGHTS = "flight_records"
CSV_LINES = "flight_csv_lines"
REQUESTS = "prediction_requests"
MODEL_TERMS = "model_terms"
EXPERIMENTS = "experiment_configs"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def flight_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FLIGHTS)


def csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CSV_LINES)


def prediction_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, REQUESTS)


def model_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MODEL_TERMS)


def experiment_configs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, EXPERIMENTS)
