"""The cleaning stage: raw flow rows of not-yet-cleaned capture files to one
numeric table.

Per source (capture file), in one pass of statistics:

* rows are numbered ``pos`` in time order (parsed time, then line);
* a header column survives when at least ``floor(0.7 * rows)`` of its values
  are present; dropped and absent columns are null;
* infinities and NaN become null, numeric nulls take the source's exact
  median, text nulls the source's most frequent value (ties to the smallest,
  ``UNKNOWN`` when there is none);
* the label is trimmed and coded with the class dictionary, which is first
  extended with unseen names (next ids, in order of first appearance);
* other text becomes its rank among the source's sorted distinct values;
* the time text becomes epoch seconds.

The output is written partitioned by source (a rerun source replaces its
partition), the extended dictionary is saved, and each file's path is added
to the ledger only after the write commits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowseq.functions.columns import finite_or_null, is_present
from flowseq.functions.time import epoch_seconds
from flowseq.operators import cleaning, labels, ordering
from flowseq.operators.profiling import column_types, numeric_columns, string_columns
from flowseq.plans.isolation import run_isolated
from flowseq.sources import ledger as ledger_ops
from flowseq.sources import listing

STAGE = "cleaning"
MIN_PRESENT = 0.7


@dataclass
class CleanResult:
    cleaned: str
    label_map: str
    ledger: str
    status: DataFrame
    rows: DataFrame


def source_parameters(flows: DataFrame, header_cols: DataFrame, min_present: float = MIN_PRESENT) -> DataFrame:
    """One row per source: ``rows``, and per column ``keep__c`` (header column
    present often enough) and ``fill__c`` (median or mode)."""
    types = column_types(flows)
    value_cols = [c for c in flows.columns if c not in ("source", "line_no", "label")]
    nums = [c for c in numeric_columns(flows) if c in value_cols]
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(is_present(c, types[c])).alias(f"present__{c}") for c in value_cols]
    stats = flows.groupBy("source").agg(*aggs)
    medians = cleaning.exact_medians(flows, nums).groupBy("source").agg(*[
        F.max(F.when(F.col("column_name") == c, F.col("fill_value"))).alias(f"fill__{c}") for c in nums])
    header = header_cols.groupBy("source").agg(F.collect_set("column_name").alias("_fs_header"))
    modes = cleaning.categorical_fill_values(flows, header_cols).groupBy("source").agg(*[
        F.max(F.when(F.col("column_name") == c, F.col("fill_value"))).alias(f"fill__{c}")
        for c in string_columns(flows)])
    needed = F.floor(F.lit(float(min_present)) * F.col("rows").cast("double"))
    keep = [(F.array_contains("_fs_header", c) & (F.col(f"present__{c}") >= needed)).alias(f"keep__{c}")
            for c in value_cols]
    return (stats.join(header, "source").join(modes, "source", "left").join(medians, "source", "left")
            .select("source", "rows", *keep, *[f"fill__{c}" for c in nums], *[
                F.col(f"fill__{c}") for c in string_columns(flows)]))


def clean_rows(flows: DataFrame, header_cols: DataFrame, label_map: DataFrame,
               min_present: float = MIN_PRESENT) -> DataFrame:
    """The cleaned table for all sources in ``flows`` (see module doc)."""
    params = source_parameters(flows, header_cols, min_present)
    texts = string_columns(flows)
    nums = [c for c in numeric_columns(flows) if c != "line_no"]
    book = cleaning.ordinal_code_book(flows, header_cols)
    base = ordering.time_order(flows).drop("epoch_seconds")
    base = labels.encode_labels(base, label_map, "label", "_fs_label")
    joined = base.join(params, "source")
    cols = [F.col("source"), F.col("pos"), F.col("line_no").cast("long").alias("line_no"),
            F.when(F.col("keep__timestamp"), epoch_seconds("timestamp")).alias("timestamp"),
            F.col("_fs_label").cast("int").alias("label")]
    for c in nums:
        filled = F.coalesce(finite_or_null(c).cast("double"), F.col(f"fill__{c}"))
        cols.append(F.when(F.col(f"keep__{c}"), filled).alias(c))
    for c in texts:
        cols.append(F.when(F.col(f"keep__{c}"), F.coalesce(F.col(c), F.col(f"fill__{c}"))).alias(c))
    out = joined.select(*cols)
    for c in texts:
        codes = book.where(F.col("column_name") == c).select(
            F.col("source").alias("_fs_s"), F.col("value").alias("_fs_v"), F.col("code").alias("_fs_code"))
        out = (out.join(codes, (out["source"] == codes["_fs_s"]) & (out[c] == codes["_fs_v"]), "left")
               .withColumn(c, F.when(F.col(c).isNotNull(), F.coalesce("_fs_code", F.lit(0))).cast("int"))
               .drop("_fs_s", "_fs_v", "_fs_code"))
    ordered = ["source", "pos", "line_no", "timestamp", "label"] + [
        c for c in flows.columns if c in nums or c in texts]
    return out.select(*ordered)


def pending_files(listing_df: DataFrame, ledger: DataFrame, folder: str = listing.CAPTURE_FOLDER,
                  stage: str = STAGE) -> DataFrame:
    """Data files of ``folder`` with ``source`` and ``status`` (``skipped``
    when the ledger holds the exact path for ``stage``, else ``pending``)."""
    files = listing.data_files(listing_df, folder).select("path", F.col("stem").alias("source"), "header")
    done = ledger.where(F.col("stage") == stage).select("path").distinct().withColumn("_fs_done", F.lit(True))
    return (files.join(done, "path", "left")
            .withColumn("status", F.when(F.col("_fs_done"), F.lit("skipped")).otherwise(F.lit("pending")))
            .drop("_fs_done"))


def cleaned_schema(flows: DataFrame) -> str:
    """The stored columns of cleaned rows: numbers as doubles, texts as codes."""
    values = {c: "double" for c in numeric_columns(flows) if c != "line_no"} | {c: "int" for c in string_columns(flows)}
    names = [c for c in flows.columns if c in values and c not in ("source", "timestamp", "label")]
    return ", ".join(["pos bigint, line_no bigint, timestamp bigint, label int", *(f"`{name}` {values[name]}" for name in names), "source string"])


def run_cleaning(spark: SparkSession, flows: DataFrame, listing_df: DataFrame, label_map: DataFrame,
                 ledger_path: str, out_dir: str, folder: str = listing.CAPTURE_FOLDER,
                 min_present: float = MIN_PRESENT, target: str = "label") -> CleanResult:
    """Clean every pending data file and record it.

    Files whose header lacks the ``target`` column are reported as ``failed``, as are
    those that make cleaning fail; they are left out of the ledger while the others go
    on.  Header-only files are cleaned (they give no rows) and recorded.  A run into a
    folder that holds an earlier run's output continues its class dictionary, and
    writes nothing when no file is pending.  Returns where things were written, the
    cleaned rows, and a status table ``path, source, status, reason``.
    """
    ledger = ledger_ops.read_ledger(spark, ledger_path)
    status_dir = f"{out_dir.rstrip('/')}/status"
    files = pending_files(listing_df, ledger, folder)
    fields = listing.header_fields(files.select("path", "header"))
    has_target = fields.groupBy("path").agg(F.max(F.col("name") == target).alias("_fs_ok"))
    lacking = (F.col("status") == "pending") & ~F.coalesce("_fs_ok", F.lit(False))
    files = (files.join(has_target, "path", "left")
             .select("path", "source", F.when(lacking, F.lit("failed")).otherwise(F.col("status")).alias("status"),
                     F.when(lacking, F.lit(f"no {target} column")).alias("reason")))
    cleaned_dir = f"{out_dir.rstrip('/')}/cleaned"
    label_dir = f"{out_dir.rstrip('/')}/label_map"
    map_schema = "label_name string, label_id int"

    def result(status: DataFrame) -> CleanResult:
        return CleanResult(cleaned_dir, label_dir, ledger_path, status, ledger_ops.read_or_empty(spark, cleaned_dir, cleaned_schema(flows)))

    saved_map = ledger_ops.read_or_empty(spark, label_dir, map_schema)
    if not saved_map.isEmpty() and files.where(F.col("status") == "pending").isEmpty():
        return result(files)
    # Fix the plan of this run before anything is recorded.
    files.write.mode("overwrite").parquet(status_dir)
    files = spark.read.parquet(status_dir)
    todo = files.where(F.col("status") == "pending")
    if saved_map.isEmpty():
        label_map.select("label_name", F.col("label_id").cast("int").alias("label_id")).write.mode("overwrite").parquet(label_dir)

    def clean(sources: list[str]) -> None:
        chosen = F.broadcast(spark.createDataFrame([(s,) for s in sources], "source string"))
        rows = flows.join(chosen, "source", "left_semi")
        header_cols = listing.source_columns(listing_df.join(todo.join(chosen, "source", "left_semi").select("path"), "path", "left_semi"), folder)
        # Ids already given are never rewritten: new names are only appended.
        known = spark.read.schema(map_schema).parquet(label_dir)
        labels.new_label_names(rows, known).write.mode("append").parquet(label_dir)
        cleaned = clean_rows(rows, header_cols, spark.read.schema(map_schema).parquet(label_dir), min_present)
        (cleaned.sortWithinPartitions("source", "pos").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("source").parquet(cleaned_dir))

    # File names only; the rows of all files go through one plan unless one of them fails.
    pending = sorted(row["source"] for row in todo.select("source").distinct().collect())
    status = with_failures(files, run_isolated(pending, clean), "cleaned")
    ledger_ops.append_ledger_rows(status.where("status = 'cleaned'"), ledger_path, STAGE)
    return result(status)


def with_failures(files: DataFrame, failed: dict[str, str], done: str) -> DataFrame:
    """Set the status of pending files to ``done``, or to ``failed`` with a reason."""
    reasons = files.sparkSession.createDataFrame(list(failed.items()), "source string, _fs_reason string")
    pending = F.col("status") == "pending"
    return (files.join(F.broadcast(reasons), "source", "left")
            .withColumn("reason", F.when(pending, F.col("_fs_reason")).otherwise(F.col("reason")))
            .withColumn("status", F.when(pending & F.col("_fs_reason").isNotNull(), F.lit("failed")).when(pending, F.lit(done)).otherwise(F.col("status")))
            .select("path", "source", "status", "reason"))


def _start_ledger(spark: SparkSession, root: str, work: str) -> str:
    """A working copy of the given ledger, so runs never touch the input."""
    from flowseq.sources.tables import INGEST_LEDGER, read_table
    path = f"{work}/ledger"
    read_table(spark, root, INGEST_LEDGER).write.mode("overwrite").parquet(path)
    return path


def clean_flows(spark: SparkSession, root: str) -> DataFrame:
    """Run the cleaning stage over the not-yet-cleaned files and return the
    cleaned rows' key and sample columns."""
    from flowseq.session import new_work_dir
    from flowseq.sources.tables import FLOW_RECORDS, LABEL_CATALOG, SOURCE_FILES, read_table
    work = new_work_dir(spark, "clean")
    ledger_path = _start_ledger(spark, root, work)
    result = run_cleaning(spark, read_table(spark, root, FLOW_RECORDS), read_table(spark, root, SOURCE_FILES),
                          read_table(spark, root, LABEL_CATALOG), ledger_path, work)
    return result.rows.select(
        "source", "pos", "line_no", "timestamp", "label", "src_ip", "dst_ip", "flow_key", "flow_duration",
        "flow_bytes_s", "service")


def stream_clean_flows(spark: SparkSession, root: str) -> DataFrame:
    """Clean the not-yet-cleaned files as a stream of landing files; the rows equal
    those of one batch run."""
    from flowseq.session import new_work_dir
    from flowseq.sources.tables import FLOW_RECORDS, LABEL_CATALOG, SOURCE_FILES, read_table
    from flowseq.streaming import queries
    work = new_work_dir(spark, "clean-stream")
    ledger_path = _start_ledger(spark, root, work)
    listed = queries.table_stream(spark, root, SOURCE_FILES)
    flows = read_table(spark, root, FLOW_RECORDS)
    queries.run_to_end(queries.start_cleaning(listed, flows, read_table(spark, root, LABEL_CATALOG),
                                              ledger_path, work, f"{work}/checkpoint"))
    return ledger_ops.read_or_empty(spark, f"{work}/cleaned", cleaned_schema(flows)).select("source", "pos", "line_no", "timestamp", "label")


def resume_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Clean only the files the ledger lacks; report each data file's status
    and its raw row count."""
    from flowseq.session import new_work_dir
    from flowseq.sources.tables import FLOW_RECORDS, LABEL_CATALOG, SOURCE_FILES, read_table
    work = new_work_dir(spark, "resume-clean")
    ledger_path = _start_ledger(spark, root, work)
    flows = read_table(spark, root, FLOW_RECORDS)
    result = run_cleaning(spark, flows, read_table(spark, root, SOURCE_FILES),
                          read_table(spark, root, LABEL_CATALOG), ledger_path, work)
    counts = flows.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    return (result.status.join(counts, "source", "left")
            .select("path", "source", "status", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
