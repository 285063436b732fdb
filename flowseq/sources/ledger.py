"""The processed-input ledger.

The ledger is an append-only table ``(stage, path, processed_at)``.  A stage
appends an input's path only after that input's output has been committed, so
a crash between the two leaves the input pending and it is redone (its output
partition is overwritten, never duplicated).  Reading it back collapses
repeated entries.  Paths are compared as written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("processed_at", T.TimestampType(), False),
])

STAGES = ("cleaning", "features", "sequences", "training")


def ledger_state(ledger: DataFrame) -> DataFrame:
    """One row per distinct ``(stage, path)`` with its entry count and the
    first and last time it was recorded."""
    return ledger.groupBy("stage", "path").agg(
        F.count("*").alias("entries"),
        F.min("processed_at").alias("first_at"),
        F.max("processed_at").alias("last_at"),
    )


def _per_stage(discovered: DataFrame, stages) -> DataFrame:
    """Each distinct discovered path once per stage."""
    return (discovered.select("path").distinct()
            .withColumn("stage", F.explode(F.array(*[F.lit(s) for s in stages])))
            .select("stage", "path"))


def pending_inputs(discovered: DataFrame, ledger: DataFrame, stages=("cleaning", "features", "sequences")) -> DataFrame:
    """Discovered paths not yet recorded for each stage (exact path text)."""
    candidates = _per_stage(discovered, stages)
    done = ledger.select("stage", "path").distinct()
    return candidates.join(done, ["stage", "path"], "left_anti").select("stage", "path")


def pending_counts(discovered: DataFrame, ledger: DataFrame, stages=("cleaning", "features", "sequences")) -> DataFrame:
    """Per stage, how many discovered files are skipped (already done) and
    how many are pending."""
    done = ledger.select("stage", "path").distinct().withColumn("done", F.lit(True))
    return (_per_stage(discovered, stages)
            .join(done, ["stage", "path"], "left")
            .groupBy("stage")
            .agg(F.count_if(F.col("done").isNotNull()).alias("skipped"),
                 F.count_if(F.col("done").isNull()).alias("pending")))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet folder read with ``schema``; one that was never written is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # Unlike a DataFrame of no Python rows, this starts no Python workers.
        fields = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger folder; an absent ledger is an empty one."""
    return read_or_empty(spark, path, LEDGER_SCHEMA)


def append_ledger(spark: SparkSession, path: str, stage: str, inputs: list[str],
                  at: dt.datetime | None = None) -> None:
    """Append ``inputs`` for ``stage``.  Call only after their output commits."""
    if not inputs:
        return
    at = at or dt.datetime.now(dt.timezone.utc)
    rows = [(stage, p, at) for p in inputs]
    spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def append_ledger_rows(paths: DataFrame, ledger_path: str, stage: str) -> None:
    """Append every path of ``paths`` for ``stage``, stamped now.  Call only
    after their output commits."""
    (paths.select(F.lit(stage).alias("stage"), F.col("path"), F.current_timestamp().alias("processed_at"))
     .coalesce(1).write.mode("append").parquet(ledger_path))
