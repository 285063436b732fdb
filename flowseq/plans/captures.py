"""Loading landed capture text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowseq.session import new_work_dir
from flowseq.sources import captures
from flowseq.sources.tables import LANDED_LINES, read_table


def load_captures(spark: SparkSession, root: str) -> DataFrame:
    """Typed flow rows of the landed capture files.  Damaged lines and rejected
    files are written beside them."""
    loaded = captures.parse_captures(read_table(spark, root, LANDED_LINES), new_work_dir(spark, "captures"))
    return loaded.rows.select("source", "line_no", "src_ip", "dst_port", "timestamp", "flow_duration", "flow_bytes_s",
                              "flow_pkts_s", "service", "label")
