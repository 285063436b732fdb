"""Reports over raw flow rows and the capture folder listing.

Every function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowseq.functions.columns import finite_or_null
from flowseq.functions.time import epoch_seconds, is_defaulted
from flowseq.operators import cleaning, labels, ordering, profiling
from flowseq.sources import ledger as ledger_ops
from flowseq.sources import listing
from flowseq.sources.tables import (FLOW_RECORDS, INGEST_LEDGER, LABEL_CATALOG, SOURCE_FILES,
                                    WINDOW_SCORES, read_table)

WINDOW_LENGTH = 60


def _flows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FLOW_RECORDS)


def _header_cols(spark: SparkSession, root: str, folder: str = listing.CAPTURE_FOLDER) -> DataFrame:
    return listing.source_columns(read_table(spark, root, SOURCE_FILES), folder)


def normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw header fields of every listed file and their clean column names."""
    return listing.header_fields(read_table(spark, root, SOURCE_FILES))


def file_discovery(spark: SparkSession, root: str, folder: str = listing.CAPTURE_FOLDER,
                   prefix: str = "", suffix: str = ".csv") -> DataFrame:
    """A stage's input files: directly in ``folder``, by prefix and suffix."""
    found = listing.discover_files(read_table(spark, root, SOURCE_FILES), folder, prefix, suffix)
    return found.select("path", "stem", "length")


def header_schemas(spark: SparkSession, root: str, folder: str = listing.CAPTURE_FOLDER) -> DataFrame:
    """Distinct normalised headers of the data files, each read once."""
    return listing.header_schemas(read_table(spark, root, SOURCE_FILES), folder)


def ledger_state(spark: SparkSession, root: str) -> DataFrame:
    """The processed-input ledger as a set per stage."""
    return ledger_ops.ledger_state(read_table(spark, root, INGEST_LEDGER))


def pending_inputs(spark: SparkSession, root: str, folder: str = listing.CAPTURE_FOLDER) -> DataFrame:
    """Discovered files each stage still has to process."""
    found = listing.discover_files(read_table(spark, root, SOURCE_FILES), folder, "", ".csv")
    return ledger_ops.pending_inputs(found, read_table(spark, root, INGEST_LEDGER))


def pending_counts(spark: SparkSession, root: str, folder: str = listing.CAPTURE_FOLDER) -> DataFrame:
    """Per stage, the number of skipped and pending files."""
    found = listing.discover_files(read_table(spark, root, SOURCE_FILES), folder, "", ".csv")
    return ledger_ops.pending_counts(found, read_table(spark, root, INGEST_LEDGER))


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, width and missing values per capture file and column."""
    return profiling.source_profile(_flows(spark, root), _header_cols(spark, root))


def drop_sparse_columns(spark: SparkSession, root: str, min_present: float = 0.7) -> DataFrame:
    """Which header columns of each file are too sparse to keep."""
    return profiling.drop_sparse_columns(_flows(spark, root), _header_cols(spark, root), min_present)


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw label values per file with row counts."""
    return profiling.label_distribution(_flows(spark, root))


def timestamp_quality(spark: SparkSession, root: str) -> DataFrame:
    """Parsed and defaulted timestamps per file, with the parsed span."""
    return profiling.timestamp_quality(_flows(spark, root))


def nonfinite_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Rate columns with infinities and NaN made missing."""
    cols = list(cleaning.RATE_COLUMNS)
    return _flows(spark, root).select("source", "line_no", *[finite_or_null(c).alias(c) for c in cols])


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Epoch seconds of each row's time text, for files that carry times."""
    flows = _flows(spark, root)
    timed = cleaning.sources_with_times(flows).where("has_time").select("source")
    return (flows.join(timed, "source", "left_semi")
            .select("source", "line_no", "timestamp", epoch_seconds("timestamp").alias("epoch_seconds"),
                    is_defaulted("timestamp").alias("defaulted")))


def time_order(spark: SparkSession, root: str) -> DataFrame:
    """Dense position of every row within its file, in time order."""
    ordered = ordering.time_order(_flows(spark, root).select("source", "line_no", "timestamp"))
    return ordered.select("source", "pos", "line_no", "epoch_seconds")


def impute_numeric(spark: SparkSession, root: str, strategy: str = "median") -> DataFrame:
    """Fill value and filled-cell count per file and numeric column."""
    return cleaning.numeric_fill_values(_flows(spark, root), _header_cols(spark, root), strategy)


def approx_median_impute(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Like :func:`impute_numeric` with the median, from a bounded-memory
    quantile sketch instead of an exact median."""
    res = cleaning.numeric_fill_values(_flows(spark, root), _header_cols(spark, root), "median", accuracy=accuracy)
    return res.select("source", "column_name", "fill_value", "filled")


def impute_categorical(spark: SparkSession, root: str, strategy: str = "mode") -> DataFrame:
    """Fill value and null count per file and categorical column."""
    return cleaning.categorical_fill_values(_flows(spark, root), _header_cols(spark, root), strategy)


def ordinal_encode(spark: SparkSession, root: str) -> DataFrame:
    """Per-file code book of categorical values."""
    return cleaning.ordinal_code_book(_flows(spark, root), _header_cols(spark, root))


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Rate and duration gaps filled from the last earlier known value."""
    return cleaning.forward_fill_flows(_flows(spark, root))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Each flow row's numeric values as one float vector, label apart."""
    return cleaning.assemble_features(_flows(spark, root))


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Class id of every flow row's label under the frozen dictionary."""
    flows = _flows(spark, root).select("source", "line_no", "label")
    coded = labels.encode_labels(flows, read_table(spark, root, LABEL_CATALOG))
    return coded.select("source", "line_no", "label_id")


def extend_label_map(spark: SparkSession, root: str) -> DataFrame:
    """The class dictionary extended with every unseen label name."""
    return labels.extend_label_map(_flows(spark, root), read_table(spark, root, LABEL_CATALOG))


def decode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Class names for the true labels of scored windows."""
    scores = read_table(spark, root, WINDOW_SCORES).select("source", "window_id", "label")
    return labels.decode_labels(scores, read_table(spark, root, LABEL_CATALOG))


def window_class_share(spark: SparkSession, root: str, threshold: float = 0.3,
                       length: int = WINDOW_LENGTH) -> DataFrame:
    """Share of each file's 60-row windows per true class (the label of the
    window's last row), flagging shares over ``threshold``.

    A window ends at every position ``length - 1`` and later, so the windows
    and their labels come straight from the time-ordered rows; no window
    contents are materialised.
    """
    flows = _flows(spark, root).select("source", "line_no", "timestamp", labels.trimmed("label").alias("label"))
    ordered = ordering.time_order(flows)
    ends = ordered.where(F.col("pos") >= length - 1)
    counts = ends.groupBy("source", "label").agg(F.count(F.lit(1)).alias("windows"))
    return share_of_source(counts, "windows", threshold)


def share_of_source(counts: DataFrame, count_col: str, threshold: float) -> DataFrame:
    """Add ``share`` (of the source's total) and ``alert`` (share above
    ``threshold``) to per-source class counts."""
    totals = counts.groupBy("source").agg(F.sum(count_col).alias("_fs_total"))
    return (counts.join(totals, "source")
            .withColumn("share", F.col(count_col) / F.col("_fs_total"))
            .withColumn("alert", F.col("share") > F.lit(threshold))
            .drop("_fs_total"))
