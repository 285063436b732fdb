"""Raw capture CSV text to typed flow rows.

The input is one row per text line (``path``, ``line_no`` from 1, ``text``), as
:func:`folder_lines` reads them from a folder.  Every file brings its own header, so
a line's fields are placed by its file's header rather than by one fixed layout, and
all files are read in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowseq.functions.columns import file_stem
from flowseq.operators.ordering import dense_position
from flowseq.sources.listing import header_fields

# Columns of flow rows besides their source and line, by type; those not named here are doubles.
TEXT_COLUMNS = ("flow_key", "src_ip", "dst_ip", "timestamp", "service", "state", "label")
INT_COLUMNS = ("src_port", "dst_port", "protocol", "fwd_psh_flags", "fwd_urg_flags", "fin_flag_cnt", "syn_flag_cnt",
               "rst_flag_cnt", "psh_flag_cnt", "ack_flag_cnt", "urg_flag_cnt", "init_fwd_win_byts",
               "init_bwd_win_byts", "sttl", "dttl", "sloss", "dloss")
LONG_COLUMNS = ("flow_duration", "tot_fwd_pkts", "tot_bwd_pkts", "totlen_fwd_pkts", "totlen_bwd_pkts",
                "fwd_header_len", "bwd_header_len")
FLOW_COLUMNS = """
    flow_key src_ip src_port dst_ip dst_port protocol timestamp flow_duration tot_fwd_pkts tot_bwd_pkts
    totlen_fwd_pkts totlen_bwd_pkts fwd_pkt_len_max fwd_pkt_len_min fwd_pkt_len_mean fwd_pkt_len_std
    bwd_pkt_len_max bwd_pkt_len_min bwd_pkt_len_mean bwd_pkt_len_std flow_bytes_s flow_pkts_s flow_iat_mean
    flow_iat_std flow_iat_max flow_iat_min fwd_iat_tot fwd_iat_mean fwd_iat_std fwd_iat_max fwd_iat_min
    bwd_iat_tot bwd_iat_mean bwd_iat_std bwd_iat_max bwd_iat_min fwd_psh_flags fwd_urg_flags fwd_header_len
    bwd_header_len fwd_pkts_s bwd_pkts_s pkt_len_min pkt_len_max pkt_len_mean pkt_len_std pkt_len_var
    fin_flag_cnt syn_flag_cnt rst_flag_cnt psh_flag_cnt ack_flag_cnt urg_flag_cnt down_up_ratio
    init_fwd_win_byts init_bwd_win_byts active_mean active_std idle_mean idle_std service state sttl dttl
    sload dload sloss dloss label""".split()

# One field with the comma before it: quoted (a doubled quote stands for one) or plain.
_FIELD = r',(?:"(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'


@dataclass
class Captures:
    rows: DataFrame
    bad_lines: DataFrame
    files: DataFrame


def folder_lines(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Every line of a folder's text files with its ``path`` and ``line_no``.

    Large files are read in blocks; lines are numbered by block, then place in it.
    """
    lines = spark.read.option("pathGlobFilter", glob).text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_fs_block"),
        F.monotonically_increasing_id().alias("_fs_row"), F.col("value").alias("text"))
    numbered = dense_position(lines, ["path"], ["_fs_block", "_fs_row"], out="line_no")
    return numbered.select("path", (F.col("line_no") + 1).alias("line_no"), "text")


def split_fields(line: Column | str) -> Column:
    """The fields of one CSV line, without the quotes around them."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(0))

    def plain(field: Column) -> Column:
        value = F.substr(field, F.lit(2))
        quoted = (F.length(value) > 1) & value.startswith('"') & value.endswith('"')
        inner = F.replace(F.substr(value, F.lit(2), F.length(value) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(value)

    text = F.col(line) if isinstance(line, str) else line
    # Few lines hold quotes, and cutting at commas is many times faster.
    return F.when(text.contains('"'), F.transform(found, plain)).otherwise(F.split(text, ",", -1))


def _typed(value: Column, name: str) -> Column:
    """The field as its column's type; null when it is no such number."""
    if name in TEXT_COLUMNS:
        return value
    if name in INT_COLUMNS or name in LONG_COLUMNS:
        return value.try_cast("int" if name in INT_COLUMNS else "bigint")
    # Casting would take the type suffix of "1.5f" or "2d" as part of a number.
    return F.when(~F.right(value, F.lit(1)).isin("d", "D", "f", "F"), value).try_cast("double")


def capture_files(lines: DataFrame, target: str = "label") -> DataFrame:
    """One row per file: its header, where each flow column stands in it, and
    ``reason`` when the file is rejected (no header line, or no ``target``)."""
    headers = lines.where("line_no = 1").groupBy("path").agg(F.min("text").alias("header"))
    fields = header_fields(headers).groupBy("path").agg(
        F.count(F.lit(1)).alias("width"), F.map_from_entries(F.collect_list(F.struct("name", "position"))).alias("_fs_at"))
    reason = (F.when(F.col("header").isNull(), F.lit("no header line"))
              .when(F.col("_fs_at")[target].isNull(), F.lit(f"no {target} column")))
    places = F.transform(F.array(*[F.lit(c) for c in FLOW_COLUMNS]), lambda c: F.col("_fs_at")[c])
    return (lines.select("path").distinct().join(headers, "path", "left").join(fields, "path", "left")
            .select("path", file_stem("path").alias("source"), "header", "width", places.alias("places"), reason.alias("reason")))


def parse_captures(lines: DataFrame, out_dir: str, target: str = "label") -> Captures:
    """Read capture lines into flow rows, written below ``out_dir``.

    ``rows`` holds ``source``, ``line_no`` and all flow columns; those a header lacks
    are null.  Blank lines (null ones too) and repeats of the header are skipped.
    ``bad_lines`` holds lines with more or fewer fields than their header.  ``files``
    names every file, with the reason if it was rejected; a rejected file gives
    neither rows nor bad lines.
    """
    spark, base = lines.sparkSession, out_dir.rstrip("/")
    capture_files(lines, target).write.mode("overwrite").parquet(f"{base}/files")
    files = spark.read.parquet(f"{base}/files")
    data = (lines.where((F.col("line_no") > 1) & F.col("text").rlike(r"\S"))
            .join(files.where("reason is null"), "path").where("text <> header")
            .withColumn("fields", split_fields("text")).withColumn("ok", F.size("fields") == F.col("width")))
    placed = F.transform("places", lambda at: F.nullif(F.get("fields", at), F.lit(""))).alias("placed")
    data = data.select("source", "path", "line_no", "text", "ok", placed)
    typed = [_typed(F.get("placed", F.lit(i)), c).alias(c) for i, c in enumerate(FLOW_COLUMNS)]
    # Good and bad lines are written together, so that each line is split once.
    split = data.select("source", "line_no", *typed, *[F.when(~F.col("ok"), F.col(c)).alias(f"_fs_{c}") for c in ("path", "text")], "ok")
    split.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("ok").parquet(f"{base}/lines")
    stored = spark.read.schema(split.schema).parquet(f"{base}/lines")
    return Captures(stored.where("ok").select("source", "line_no", *FLOW_COLUMNS),
                    stored.where(~F.col("ok")).select(F.col("_fs_path").alias("path"), "line_no", F.col("_fs_text").alias("text")),
                    files.select("path", "source", "reason"))
