"""Readers and writers: text files, ISO-8859-15 bytes and CLF export round trips.

File contents and records are made up for the test.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from logweave.functions.charset import decode_latin9, encode_latin9
from logweave.operators import ingest, records
from logweave.sources import legacy
from logweave.sources.text import read_lines, scan_log_lines, write_lines


def test_scan_keeps_empty_lines_and_carriage_returns(spark):
    root = tempfile.mkdtemp(prefix="scan-")
    os.makedirs(os.path.join(root, "c1"))
    with open(os.path.join(root, "c1", "access_log-1"), "w", encoding="utf-8", newline="") as f:
        f.write("a b\n\n  spaced  \nwith\rreturn\nü€\n")
    rows = scan_log_lines(spark, root).collect()
    assert sorted((r.source_file, r.value) for r in rows) == sorted(
        [("c1/access_log-1", v) for v in ["a b", "", "  spaced  ", "with\rreturn", "ü€"]]
    )


def test_latin9_decodes_every_byte_and_round_trips(spark):
    raw = bytes(range(0x20, 0x100))
    df = spark.createDataFrame([(bytearray(raw),)], "raw binary")
    r = df.select(decode_latin9(F.col("raw")).alias("text")).select(
        "text", encode_latin9(F.col("text")).alias("back")
    ).first()
    assert len(r.text) == len(raw)
    assert r.text == raw.decode("iso8859_15")
    assert bytes(r.back) == raw


def test_latin9_lines_are_written_byte_for_byte(spark):
    lines = [b'h - - [01/Aug/1995:00:00:01 -0400] "GET /price/\xa4/\xa6\xbd HTTP/1.0" 200 1', b"x\xbe\xe9"]
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(lines)], "line_id long, raw binary")
    decoded = legacy.scan_latin9(df)
    assert decoded.where("line_id = 0").first().value.endswith('"GET /price/€/Šœ HTTP/1.0" 200 1')
    out = os.path.join(tempfile.mkdtemp(prefix="latin9-"), "lines")
    legacy.write_latin9_lines(legacy.encode_lines(decoded), out)
    written = b""
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name), "rb") as f:
                written += f.read()
    assert sorted(written.split(b"\n")[:-1]) == sorted(lines)


def test_latin9_files_read_back(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="latin9-"), "archive")
    values = ["plain", "", "price \u20ac, \u0160koda", "caf\u00e9\r"]
    lines = spark.createDataFrame([(v,) for v in values], "value string")
    legacy.write_latin9_lines(legacy.encode_lines(lines), out)
    assert sorted(r.value for r in scan_log_lines(spark, out, encoding="ISO-8859-15").collect()) == sorted(values)


def test_text_lines_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="lines-"), "t")
    values = ["one", "", "ünï", "tab\there"]
    write_lines(spark.createDataFrame([(v,) for v in values], "value string"), out)
    assert sorted(r.value for r in read_lines(spark, out).collect()) == sorted(values)


def _records(spark):
    ts = datetime(2025, 7, 1, 23, 30, 5, tzinfo=timezone.utc)
    rows = [
        (1, "h1", None, None, ts, "-0400", "GET", "/a?x=1", None, 200, None),
        (2, "H2", "-", "bob", ts, "+0530", "POST", "/ü", "HTTP/1.1", 404, -5),
        (3, "h3", "id", "-", ts, "+0000", "HEAD", "/b", "", 304, 3000000000),
    ]
    schema = (
        "record_id long, host string, client_identd string, user_id string, ts timestamp, utc_offset string, "
        "method string, endpoint string, protocol string, response_code int, content_size long"
    )
    return spark.createDataFrame(rows, schema)


def test_export_clf_lines(spark):
    got = {r.record_id: r.line for r in records.export_clf(_records(spark)).collect()}
    assert got[1] == 'h1 - - [01/Jul/2025:19:30:05 -0400] "GET /a?x=1 " 200 0'
    assert got[2] == 'H2 - bob [02/Jul/2025:05:00:05 +0530] "POST /ü HTTP/1.1" 404 -5'
    assert got[3] == 'h3 id - [01/Jul/2025:23:30:05 +0000] "HEAD /b " 304 3000000000'


def test_exported_lines_ingest_back_to_the_records(spark):
    recs = _records(spark)
    lines = records.export_clf(recs).withColumnRenamed("line", "value")
    parsed = ingest.valid_records(ingest.ingest(lines, keep=["record_id"]), keep=["record_id"])
    back = parsed.select("record_id", "host", "user_id", F.unix_seconds("ts").alias("e"), "utc_offset",
                         "method", "endpoint", "response_code").collect()
    orig = recs.select("record_id", "host", F.coalesce("user_id", F.lit("-")).alias("user_id"),
                       F.unix_seconds("ts").alias("e"), "utc_offset", "method", "endpoint",
                       "response_code").collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, orig))


def test_unified_records_use_log_conventions(spark):
    reqs = records.as_requests(_records(spark)).collect()
    r1 = [r for r in reqs if r.id == 1][0]
    assert (r1.client_identd, r1.user_id, r1.protocol, r1.content_size) == ("-", "-", "", 0)
    assert str(r1.ts_local) == "2025-07-01 19:30:05"
    r2 = [r for r in reqs if r.id == 2][0]
    assert str(r2.ts_local) == "2025-07-02 05:00:05"


def test_dedupe_keeps_one_row_per_record_and_nulls(spark):
    recs = _records(spark)
    doubled = recs.unionByName(recs.where("record_id = 1"))
    got = records.dedupe_records(doubled).orderBy("record_id").collect()
    assert [r.record_id for r in got] == [1, 2, 3]
    assert got[0].client_identd is None and got[0].content_size is None
