"""Reading the project's tables.

A table folder holds one Parquet table per name (``<root>/<name>.parquet``).
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLOW_RECORDS = "flow_records"
SOURCE_FILES = "source_files"
LANDED_LINES = "landed_lines"
INGEST_LEDGER = "ingest_ledger"
LABEL_CATALOG = "label_catalog"
FLOW_FEATURES = "flow_features"
WINDOW_SCORES = "window_scores"
PACKET_LOG = "packet_log"
MODEL_WEIGHTS = "model_weights"
START_WEIGHTS = "start_weights"
DATASET_WINDOWS = "dataset_windows"

# Columns of flow_records that identify a row rather than describe a flow.
FLOW_KEY_COLUMNS = ("source", "line_no")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
