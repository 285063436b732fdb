"""Structured Streaming jobs: live packet rate, live packet classification
and running predicted-class shares.

Each job reads a file source incrementally, keeps its state in a checkpoint
folder, and writes every micro-batch with ``foreachBatch`` into a folder keyed
by batch id (a retried batch overwrites its own output, so nothing is written
twice).  Aggregates run in update mode: a batch writes the current value of
every group it changed, and the final table keeps each group's value from
the latest batch.  A restart on the same checkpoint resumes where the last
committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowseq.operators import metrics, packets
from flowseq.plans.cleaning import run_cleaning
from flowseq.sources.tables import read_table

CSV_TIME = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def file_stream(spark: SparkSession, folder: str, glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files in ``folder`` whose names match
    ``glob`` (schema taken from the files present now).  New files landing
    in the folder arrive as new micro-batches."""
    batch = spark.read
    reader = spark.readStream
    if glob:
        batch = batch.option("pathGlobFilter", glob)
        reader = reader.option("pathGlobFilter", glob)
    reader = reader.schema(batch.parquet(folder).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A streaming read of a table, stored as one file or as a folder of files."""
    # A plain path must be a folder for a stream; a pattern may match a file, too.
    return spark.readStream.schema(read_table(spark, root, name).schema).parquet(f"{root.rstrip('/')}/{name}{{.parquet}}")


def _batch_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{out_dir.rstrip('/')}/batch_id={batch_id}")
    return write


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_packet_rate(packet_stream: DataFrame, out_dir: str, checkpoint: str, delay: str = "15 minutes",
                      available_now: bool = True) -> StreamingQuery:
    """Packets per one-second event-time window.  Rows up to ``delay`` behind
    the latest event time seen still update their window."""
    counts = (packet_stream.withWatermark("ts", delay)
              .groupBy(F.window("ts", "1 second").alias("w"))
              .agg(F.count(F.lit(1)).alias("packets"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "packets"))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.foreachBatch(_batch_writer(out_dir)).start()


def latest_values(spark: SparkSession, out_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """Each group's values as written by the latest batch that changed it."""
    updates = spark.read.parquet(out_dir)
    latest = F.max_by(F.struct(*values), "batch_id")
    return updates.groupBy(*keys).agg(latest.alias("_fs_v")).select(*keys, *[F.col(f"_fs_v.{v}").alias(v)
                                                                              for v in values])


def start_packet_classifier(packet_stream: DataFrame, weight, bias, out_dir: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Score each IPv4 packet with a linear three-input scorer; no state."""
    scored = packets.classify_packets(packet_stream, weight, bias).select("packet_id", "ts", "pred")
    writer = scored.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.foreachBatch(_batch_writer(out_dir)).start()


def start_class_counts(score_stream: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Running window counts per source and predicted class."""
    counts = (metrics.with_pred(score_stream).groupBy("source", "pred")
              .agg(F.count(F.lit(1)).alias("windows")))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.foreachBatch(_batch_writer(out_dir)).start()


def start_benign_log(packet_stream: DataFrame, weight, bias, out_dir: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append the packets that the linear scorer takes for benign (class 0) to CSV files.

    The file sink records which files each committed batch wrote, so a restart
    neither repeats nor loses a packet.  Packets lacking an address or the protocol
    have no score and are left out.
    """
    benign = packets.classify_packets(packet_stream, weight, bias).where("pred = 0")
    writer = (benign.select(F.col("src_ip").alias("Source IP"), F.col("dst_ip").alias("Destination IP"),
                            F.col("protocol").alias("Protocol"), F.col("ts").alias("Timestamp"))
              .writeStream.format("csv").option("header", True).option("timestampFormat", CSV_TIME)
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()


def read_benign_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The packets logged so far."""
    return (spark.read.schema("source_ip string, destination_ip string, protocol int, timestamp timestamp")
            .option("header", True).option("timestampFormat", CSV_TIME).csv(out_dir))


def start_cleaning(listing_stream: DataFrame, flows: DataFrame, label_map: DataFrame, ledger_path: str, out_dir: str,
                   checkpoint: str) -> StreamingQuery:
    """Clean capture files as their listing rows arrive.

    Each batch of files is one run of the cleaning stage, which skips files the
    ledger has and replaces a half-written one, so a repeated batch changes nothing.
    """
    def clean(batch: DataFrame, batch_id: int) -> None:
        landed = f"{out_dir.rstrip('/')}/landed/{batch_id}"
        batch.write.mode("overwrite").parquet(landed)
        spark = flows.sparkSession
        run_cleaning(spark, flows, spark.read.parquet(landed), label_map, ledger_path, out_dir)

    return (listing_stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .foreachBatch(clean).start())
