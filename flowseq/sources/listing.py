"""File discovery and header schemas over a capture folder listing.

A listing is a DataFrame with one row per file (``path``, ``length``,
``modified_at`` and the raw first line ``header``).  It can come from the
``source_files`` table or from :func:`list_folder`, which asks Spark's
``binaryFile`` source for the same facts without reading file contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowseq.functions.columns import file_name, file_stem, normalize_name, parent_dir

# The raw capture folder that the flow files land in.
CAPTURE_FOLDER = "/capture/raw"


def list_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """List files of a folder (no contents) as ``path, length, modified_at``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .load(folder).select("path", "length", F.col("modificationTime").alias("modified_at")))


def discover_files(listing: DataFrame, folder: str = CAPTURE_FOLDER, prefix: str = "",
                   suffix: str = ".csv") -> DataFrame:
    """Files directly inside ``folder`` whose name starts with ``prefix`` and
    ends with ``suffix`` (both case-sensitive), with their output stem.

    Sub-folders are not searched; the stem drops only the last extension.
    """
    folder = folder.rstrip("/") or "/"
    name = file_name("path")
    keep = (parent_dir("path") == F.lit(folder)) & name.startswith(F.lit(prefix)) & name.endswith(F.lit(suffix))
    return listing.where(keep).select("path", file_stem("path").alias("stem"), *(
        [c for c in ("length", "modified_at", "header") if c in listing.columns]))


def header_fields(listing: DataFrame) -> DataFrame:
    """One row per header field: ``path, position, raw, name``.

    ``name`` is the normalised column name.  A name repeated within one header
    gets ``_<k>`` appended on its k-th later copy, so columns stay distinct.
    """
    fields = (listing.where(F.col("header").isNotNull())
              .select("path", F.posexplode(F.split("header", ",")).alias("position", "raw"))
              .withColumn("position", F.col("position").cast("int"))
              .withColumn("base", normalize_name("raw")))
    # Repeats only matter within a single header, so this window is bounded
    # by the header width.
    w = Window.partitionBy("path", "base").orderBy("position")
    copy = F.row_number().over(w) - 1
    return fields.select(
        "path", "position", "raw",
        F.when(copy == 0, F.col("base")).otherwise(F.concat("base", F.lit("_"), copy.cast("string"))).alias("name"),
    )


def data_files(listing: DataFrame, folder: str = CAPTURE_FOLDER) -> DataFrame:
    """Capture data files: ``.csv`` files directly in the folder."""
    return discover_files(listing, folder=folder, prefix="", suffix=".csv")


def source_columns(listing: DataFrame, folder: str = CAPTURE_FOLDER) -> DataFrame:
    """One row per data file's source and header column: ``source, path,
    position, column_name``."""
    files = data_files(listing, folder).select("path", F.col("stem").alias("source"))
    fields = header_fields(listing.join(files.select("path"), "path", "left_semi"))
    return files.join(fields, "path").select("source", "path", "position", F.col("name").alias("column_name"))


def header_schemas(listing: DataFrame, folder: str = CAPTURE_FOLDER, target: str = "label") -> DataFrame:
    """Group data files by their normalised column list, so each distinct
    schema is read once; ``has_label`` says whether the target column is there."""
    files = data_files(listing, folder).where(F.col("header").isNotNull())
    fields = header_fields(files.select("path", "header"))
    per_file = (fields.groupBy("path")
                .agg(F.array_sort(F.collect_list(F.struct("position", "name"))).alias("fs"))
                .select("path", F.transform("fs", lambda s: s["name"]).alias("columns")))
    return (per_file.groupBy("columns")
            .agg(F.count("*").alias("files"), F.array_sort(F.collect_list("path")).alias("paths"))
            .withColumn("has_label", F.array_contains("columns", target)))
