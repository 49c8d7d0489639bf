"""Recovered, pseudonymized and cut logs, and streamed sessions, against plain Python."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logweave import jobs, workspace
from logweave.functions.clf import LINE_PATTERN, RECORD_FIELDS
from logweave.operators import ingest, pseudonyms
from logweave.plans import replay
from logweave.plans.archive_cut import extract_latin9_files
from logweave.streaming import jobs as stream
from logweave.streaming.feed import read_feed

# The same grammar for Python, whose \s and \S would otherwise take more characters for white space.
GRAMMAR = re.compile(LINE_PATTERN.replace(r"\z", r"\Z").replace("(?s:.)", "."), re.ASCII)
SPACE = re.compile(r"[ \t\n\x0b\f\r]")


def tagged(spark, values):
    return ingest.ingest(spark.createDataFrame(list(enumerate(values)), "line_id long, value string"))


def records(df):
    return {r["line_id"]: tuple(r[c] for c in RECORD_FIELDS) for r in df.collect()}


def shortest_valid(spark, lines):
    """By id, the shortest beginning before a white-space character that the ingest takes."""
    parts = [(i, len(line[: m.start()]), line[: m.start()]) for i, line in lines for m in SPACE.finditer(line) if GRAMMAR.match(line[: m.start()])]
    rows = ingest.ingest(spark.createDataFrame(parts, "line_id long, size int, value string"), keep=["line_id", "size"]).where("is_valid").collect()
    best = {}
    for r in sorted(rows, key=lambda r: r["size"]):
        best.setdefault(r["line_id"], tuple(r[c] for c in RECORD_FIELDS))
    return best


GOOD = 'h - u [10/Jul/2025:00:00:00 +0200] "GET /a HTTP/1.0" 200 5'
BROKEN = [
    GOOD, GOOD + " ", GOOD + "\t", GOOD + "  x", GOOD + ' "-" "agent one"', GOOD + " " + GOOD, GOOD + ' "GET /b" 404 7 x', GOOD.replace("GET /a HTTP/1.0", "-") + ' 8" 300 9 x',
    GOOD.replace("GET /a HTTP/1.0", "GET /a b c d") + " ", GOOD.replace("Jul", "Jux") + " ", " " + GOOD + " ", GOOD[:40], "", " ", "\n", GOOD.replace("/a", "/" + "q" * 5000) + " tail",
    GOOD.replace(" HTTP/1.0", "") + " y", GOOD.replace("/a ", "/a   ") + "\r", GOOD + "\n" + GOOD, GOOD + " z", GOOD + " z w", GOOD + " ",
]


def test_the_shortest_whole_record_is_recovered(spark):
    found = records(replay.recover(ingest.rejected_lines(tagged(spark, BROKEN))))
    valid = {r["line_id"] for r in tagged(spark, BROKEN).where("is_valid").collect()}
    assert found == {i: r for i, r in shortest_valid(spark, list(enumerate(BROKEN))).items() if i not in valid}
    assert len(found) >= 9


def test_replays_add_each_line_once(spark, sf_mid):
    out = workspace.new_folder(spark, "replay-test")
    lines = jobs.tagged_access_log(spark, sf_mid)
    replay.load(lines, out)
    before = replay.quarantine(spark, out).collect()
    expected = shortest_valid(spark, [(r["line_id"], r["raw_line"]) for r in before])
    assert expected
    for _ in range(2):
        replay.replay(spark, out)
        assert records(replay.recovered(spark, out)) == expected
        assert replay.recovered(spark, out).count() == len(expected)
        assert {r["line_id"] for r in replay.quarantine(spark, out).collect()} == {r["line_id"] for r in before} - set(expected)
        assert replay.requests(spark, out).count() == lines.where("is_valid").count() + len(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pseudonyms_keep_counts_and_hide_names(spark, data_root, folder):
    lines = jobs.tagged_access_log(spark, os.path.join(data_root, folder))
    secret = b"made up for the test"
    rows = {r["line_id"]: r["line"] for r in pseudonyms.pseudonymize(lines, secret).collect()}
    again = {r["line_id"]: r["line"] for r in pseudonyms.pseudonymize(lines.repartition(3), secret).collect()}
    other = {r["line_id"]: r["line"] for r in pseudonyms.pseudonymize(lines, b"another").collect()}
    assert rows == again
    names = [defaultdict(set), defaultdict(set), defaultdict(set)]
    valid = lines.where("is_valid").select("line_id", "raw_line").collect()
    assert {r["line_id"] for r in valid} == set(rows)
    for r in valid:
        old, new, elsewhere = (text.split(" ", 3) for text in (r["raw_line"], rows[r["line_id"]], other[r["line_id"]]))
        assert old[3] == new[3] and GRAMMAR.match(rows[r["line_id"]])
        for name, a, b, c in zip(names, old, new, elsewhere):
            name[a].add(b)
            assert (a == b == c == "-") or len({a, b, c}) == 3
    for name in names:
        assert all(len(found) == 1 for found in name.values()) and len({next(iter(f)) for f in name.values()}) == len(name)


def test_the_secret_is_in_no_plan(spark, sf_small, capsys):
    pseudonyms.pseudonymize(jobs.tagged_access_log(spark, sf_small), b"made-up-secret").explain("extended")
    assert "made-up-secret" not in capsys.readouterr().out
    with pytest.raises(ValueError):
        pseudonyms.pseudonym("host", b"")


def test_latin9_files_are_cut_at_any_line_end(spark, tmp_path):
    stamp = 'h - é€ [{}] "GET /Šœ\u0085x HTTP/1.0" 200 5'
    zone = timezone(timedelta(hours=-4))
    start, end = datetime(2025, 7, 10, tzinfo=zone), datetime(2025, 7, 20, tzinfo=zone)
    stamps = ["10/Jul/2025:00:00:00 -0400", "09/Jul/2025:23:59:59 -0400", "10/Jul/2025:06:00:00 +0200", "20/Jul/2025:00:00:00 -0400", "20/Jul/2025:00:00:01 -0400"]
    lines = [stamp.format(s) for s in stamps]
    inside = [lines[0], lines[2], lines[3]]
    files = {"a/one.log": "\n".join([*lines, "", "broken €"]), "a/two.log": "\r\n".join(lines) + "\r\n", "b/one.log": "\r".join(lines) + "\r", "b/none.log": ""}
    for name, text in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode("iso8859-15"))
    out = str(tmp_path / "out")
    kept = extract_latin9_files(spark, str(tmp_path / "in"), out, start, end)
    assert sorted(map(tuple, kept.collect())) == sorted((name, line) for name in files if name != "b/none.log" for line in inside)
    assert spark.read.parquet(f"{out}/audit").first().asDict() == {"recognized": 15, "erroneous": 2, "filtered_out": 6}
    written = b"".join(p.read_bytes() for p in (tmp_path / "out" / "lines").rglob("part-*"))
    assert sorted(written.split(b"\n")) == sorted([b""] + [line.encode("iso8859-15") for line in inside * 3])


def expected_sessions(rows, late=timedelta(days=3), gap=timedelta(minutes=30)):
    by_line = {r["raw_line"]: (r["host"], r["ts"]) for r in rows if timedelta(0) <= r["arrival_ts"] - r["ts"] <= late}
    by_host = defaultdict(list)
    for host, ts in by_line.values():
        by_host[host].append(ts)
    newest, found = max(ts for _, ts in by_line.values()), set()
    for host, times in by_host.items():
        times.sort()
        cuts = [0, *(i for i in range(1, len(times)) if times[i] - times[i - 1] > gap), len(times)]
        found |= {(host, times[i], times[j - 1], j - i) for i, j in zip(cuts, cuts[1:]) if times[j - 1] + late + gap < newest}
    return found


def test_closed_sessions_are_emitted_once(spark, sf_small):
    feed = spark.read.parquet(f"{sf_small}/log_stream.parquet").orderBy("event_offset")
    rows = feed.collect()
    # Gaps of exactly 30 minutes and a second more; lines as late as allowed, and later.
    newest = max(r["arrival_ts"] for r in rows)
    landing, out = workspace.new_folder(spark, "landing"), workspace.new_folder(spark, "closed")
    made = []
    for i, (minutes, seconds, late) in enumerate([(0, 0, 60), (30, 0, 60), (60, 1, 60), (61, 0, 86400 * 3), (62, 0, 86400 * 3 + 1), (63, 0, -1), (12000, 0, 1)]):
        ts = datetime(2025, 9, 1, tzinfo=timezone.utc) + timedelta(minutes=minutes, seconds=seconds)
        line = f'gap-host - - [{ts:%d/%b/%Y:%H:%M:%S} +0000] "GET /{i} HTTP/1.0" 200 5'
        made.append((10**9 + i, ts + timedelta(seconds=late), "c", line))
    made.sort(key=lambda r: r[1])
    assert newest.timestamp() < made[0][1].timestamp()
    every = feed.select("event_offset", "arrival_ts", "collector", "value").unionByName(
        spark.createDataFrame(made, "event_offset long, arrival_ts timestamp, collector string, value string"))
    every = every.withColumn("part", F.ntile(5).over(Window.orderBy("arrival_ts"))).cache()
    emitted = []
    for last in (2, 5):
        for part in range(1 if last == 2 else 3, last + 1):
            every.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{landing}/chunk-{part:05d}")
        stream.start_closed_sessions(read_feed(spark, f"{landing}/*"), out).awaitTermination()
        emitted.append(sorted(map(tuple, stream.read_closed_sessions(spark, out).collect())))
    assert set(emitted[0]) <= set(emitted[1])
    valid = ingest.ingest(every, keep=["arrival_ts"]).where("is_valid").collect()
    assert emitted[1] == sorted(expected_sessions(valid))
    assert {r[3] for r in emitted[1] if r[0] == "gap-host"} == {2}
