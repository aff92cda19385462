"""Monitoring reports over received change events and lake commit logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import monitoring as M
from candlewick.sources.tables import read_table


def delivery_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event kind: frames and exact nearest-rank delivery-latency percentiles."""
    return M.latency_report(read_table(spark, data_dir, "change_receipts"))


def delivery_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event kind: frames and sketch-based delivery-latency percentiles."""
    return M.latency_report_approx(read_table(spark, data_dir, "change_receipts"))


def lake_throughput_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lake table: records, add actions, time span and rates from its commit log."""
    return M.throughput_report(read_table(spark, data_dir, "commit_log"))
