"""Capture text becomes typed rows, whatever the header, the quoting or the damage."""

import csv
import math
import os

from flowseq.session import new_work_dir
from flowseq.sources import captures
from flowseq.sources.tables import FLOW_RECORDS, LANDED_LINES, read_table

# Small capture files made up for this test.
WIDE = """Src IP, Dst Port,Flow Bytes/s,Service, Label
10.0.0.1,80,Infinity,"web, ""plain\""",BENIGN

10.0.0.2,x,NaN,, Bot
10.0.0.2,443,1.5f,dns
10.0.0.3,443,-2.5,"dns",Bot
Src IP, Dst Port,Flow Bytes/s,Service, Label
10.0.0.3,443,-2.5,dns,Bot,1
"""


def test_files_are_read_by_their_own_headers(spark):
    folder = new_work_dir(spark, "capture-text").removeprefix("file:")
    for name, text in {"a.b.csv": WIDE, "c.csv": "label,src_ip\nBot,\n", "d.csv": "src_ip\n10.0.0.1\n", "e.csv": "label\n"}.items():
        with open(os.path.join(folder, name), "w") as file:
            file.write(text)
    loaded = captures.parse_captures(captures.folder_lines(spark, folder), new_work_dir(spark, "captures"))
    rows = [tuple(r) for r in loaded.rows.select("source", "line_no", "src_ip", "dst_port", "flow_bytes_s", "service", "label")
            .orderBy("source", "line_no").collect()]
    assert rows[0] == ("a.b", 2, "10.0.0.1", 80, math.inf, 'web, "plain"', "BENIGN")
    assert rows[1][:4] == ("a.b", 4, "10.0.0.2", None) and math.isnan(rows[1][4]) and rows[1][5:] == (None, " Bot")
    assert rows[2:] == [("a.b", 6, "10.0.0.3", 443, -2.5, "dns", "Bot"), ("c", 2, None, None, None, None, "Bot")]
    assert [r["line_no"] for r in loaded.bad_lines.orderBy("line_no").collect()] == [5, 8]
    assert {r["source"]: r["reason"] for r in loaded.files.collect()} == {"a.b": None, "c": None, "d": "no label column", "e": None}


def test_landed_files_equal_a_plain_csv_reader(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    lines = read_table(spark, root, LANDED_LINES)
    loaded = captures.parse_captures(lines, new_work_dir(spark, "captures"))
    schema = dict(read_table(spark, root, FLOW_RECORDS).dtypes)
    assert dict(loaded.rows.dtypes) == schema
    files = {}
    for r in lines.orderBy("path", "line_no").collect():
        files.setdefault(r["path"], []).append((r["line_no"], r["text"]))
    expected, damaged = {}, 0
    for path, (header, *body) in files.items():
        names = [n.strip().lower() for n in header[1].split(",")]
        if "label" not in names:
            continue
        for number, text in body:
            if text.strip() and text != header[1]:
                fields = next(csv.reader([text]))
                if len(fields) == len(names):
                    expected[path.split("/")[-1][:-4], number] = fields[names.index("label")] or None
                else:
                    damaged += 1
    assert {(r["source"], r["line_no"]): r["label"] for r in loaded.rows.select("source", "line_no", "label").collect()} == expected
    assert loaded.bad_lines.count() == damaged > 0


def test_plain_and_quoted_lines_are_split_alike(spark):
    lines = {"a,,b,": ["a", "", "b", ""], "": [""], '"a,b",c,': ["a,b", "c", ""], 'a"b,c': ['a"b', "c"]}
    frame = spark.createDataFrame([(line,) for line in lines], "text string")
    found = frame.select("text", captures.split_fields("text").alias("fields"))
    assert {r["text"]: r["fields"] for r in found.collect()} == lines
