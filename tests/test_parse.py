"""The CLF grammar on boundary lines, and the report semantics on tiny inputs.

Every line here is made up for the test.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from logweave.operators import extract, ingest, traffic

AT = "h - - [01/Aug/1995:00:00:01 -0400]"

# (line, expected "endpoint,protocol,size" or the reject reason)
BOUNDARY_LINES = [
    (f'{AT} "GET /a HTTP/1.0" 200 1839', "/a,HTTP/1.0,1839"),
    (f'{AT} "GET /a HTTP/1.0" 404 -', "/a,HTTP/1.0,0"),
    (f'{AT} "GET /a HTTP/1.0" 200 12.5', "/a,HTTP/1.0,0"),
    (f'{AT} "GET /a HTTP/1.0" 200 -5', "/a,HTTP/1.0,-5"),
    (f'{AT} "GET /a HTTP/1.0" 200 2147483648', "/a,HTTP/1.0,2147483648"),
    (f'{AT} "GET /a HTTP/1.0" 200 99999999999999999999', "/a,HTTP/1.0,0"),
    (f'{AT} "GET /a" 200 1', "/a,,1"),
    (f'{AT} "GET /a  HTTP/1.0 " 200 1', "/a,HTTP/1.0,1"),
    (f'{AT} "GET /a b" 200 1', "/a,b,1"),
    (f'{AT} "GET /A?x=1 HTTP/1.0" 200 1', "/A?x=1,HTTP/1.0,1"),
    (f'{AT} "get /€/ü HTTP/1.0" 200 +7', "/€/ü,HTTP/1.0,7"),
    (f'{AT} "GET /a b HTTP/1.0" 200 1', "pattern"),
    (f'{AT} "GET" 400 1', "pattern"),
    (f'{AT} "GET /a HTTP/1.0" 20 1', "pattern"),
    (f'{AT} "GET /a HTTP/1.0" 200 1 ', "pattern"),
    (f'{AT} "GET /a HTTP/1.0" 200 1 "-" "curl/8"', "pattern"),
    (" ", "pattern"),
    ("", "pattern"),
    ("\t", "pattern"),
    ('h - - [01/Foo/1995:00:00:01 -0400] "GET /a" 200 1', "timestamp"),
    ('h - - [1/Aug/1995:00:00:01 -0400] "GET /a" 200 1', "timestamp"),
    ('h - - [01/Aug/1995:00:00:01 +1900] "GET /a" 200 1', "timestamp"),
    ('h - - [01/Aug/1995:00:00:01 +1801] "GET /a" 200 1', "timestamp"),
    ('h - - [31/Feb/1995:00:00:01 -0400] "GET /a" 200 1', "timestamp"),
    ('h - - [31/Jun/2025:00:00:01 -0400] "GET /a" 200 1', "timestamp"),
    ('h - - [01/Aug/1995:24:00:00 -0400] "GET /a" 200 1', "timestamp"),
    ('h - - [01/Aug/1995:23:59:60 -0400] "GET /a" 200 1', "timestamp"),
    ('h - - [01/Aug/1995:00:00:01\t-0400] "GET /a" 200 1', "timestamp"),
    ('h - - [01/AUG/1995:00:00:01 -0400] "GET /a" 200 1', "/a,,1"),
    ('h - - [01/aug/1995:00:00:01 +1800] "GET /a" 200 1', "/a,,1"),
    ('h - - [29/Feb/2024:00:00:01 -0400] "GET /a" 200 1', "/a,,1"),
]


def _tagged(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")
    return ingest.ingest(df)


def test_boundary_lines(spark):
    rows = {r.line_id: r for r in _tagged(spark, [line for line, _ in BOUNDARY_LINES]).collect()}
    for i, (line, expected) in enumerate(BOUNDARY_LINES):
        r = rows[i]
        assert r.raw_line == line
        if expected in ("pattern", "timestamp"):
            assert (r.is_valid, r.reject_reason) == (False, expected), line
            assert r.host is None and r.ts is None and r.content_size is None
        else:
            got = f"{r.endpoint},{r.protocol},{r.content_size}"
            assert (r.is_valid, r.reject_reason, got) == (True, None, expected), line


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_wall_clock_and_instant_do_not_depend_on_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        line = 'h - - [01/Aug/1995:23:30:00 -0400] "GET /a HTTP/1.0" 404 1'
        v = ingest.valid_records(_tagged(spark, [line]))
        r = v.selectExpr(
            "unix_seconds(ts) AS e", "CAST(ts_local AS STRING) AS wall", "utc_offset",
            "dayofmonth(ts_local) AS d", "hour(ts_local) AS h",
        ).first()
        expected = int(datetime(1995, 8, 2, 3, 30, tzinfo=timezone.utc).timestamp())
        assert (r.e, r.wall, r.utc_offset, r.d, r.h) == (expected, "1995-08-01 23:30:00", "-0400", 1, 23)
        assert traffic.requests_per_day(v).collect()[0].day == 1
        assert traffic.not_found_per_hour(v).collect()[0].hour == 23
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def _line(day="01", mon="Aug", year="1995", time="12:00:00", host="h", code=200, size="1",
          endpoint="/a", method="GET", off="-0400"):
    return f'{host} - - [{day}/{mon}/{year}:{time} {off}] "{method} {endpoint} HTTP/1.0" {code} {size}'


def _valid(spark, lines):
    return ingest.valid_records(_tagged(spark, lines))


def test_size_stats_count_dash_and_truncate(spark):
    r = traffic.content_size_stats(_valid(spark, [_line(size="-"), _line(size="1"), _line(size="4")])).first()
    assert (r.min_size, r.max_size, r.avg_size) == (0, 4, 1)


def test_size_stats_truncate_toward_zero_for_negative_sums(spark):
    r = traffic.content_size_stats(_valid(spark, [_line(size="-5"), _line(size="0")])).first()
    assert r.avg_size == -2


def test_size_stats_empty_input_gives_nulls(spark):
    r = traffic.content_size_stats(_valid(spark, ["junk"])).first()
    assert (r.min_size, r.max_size, r.avg_size) == (None, None, None)


def test_frequent_hosts_need_more_than_ten(spark):
    lines = [_line(host="a")] * 10 + [_line(host="b")] * 11
    assert [r.host for r in traffic.frequent_hosts(_valid(spark, lines)).collect()] == ["b"]


def test_top_endpoints_ties_by_name(spark):
    lines = [_line(endpoint=f"/e{i:02d}") for i in range(11)]
    got = [r.endpoint for r in traffic.top_endpoints(_valid(spark, lines)).collect()]
    assert got == [f"/e{i:02d}" for i in range(10)]


def test_error_endpoints_count_every_status_but_200(spark):
    lines = [_line(code=c) for c in (200, 206, 302, 304, 404)]
    assert [tuple(r) for r in traffic.top_error_endpoints(_valid(spark, lines)).collect()] == [("/a", 4)]


def test_days_of_different_months_merge(spark):
    lines = [_line(day="01", mon="Jul"), _line(day="01", mon="Aug")]
    assert [tuple(r) for r in traffic.requests_per_day(_valid(spark, lines)).collect()] == [(1, 2)]


def test_avg_requests_per_host_truncates(spark):
    lines = [_line(host="a")] * 3 + [_line(host="b")] * 2
    assert [tuple(r) for r in traffic.avg_requests_per_host_per_day(_valid(spark, lines)).collect()] == [(1, 2)]


def test_top_404_hosts_fill_with_zero(spark):
    lines = [_line(host="a", code=404), _line(host="b", code=200)]
    assert [tuple(r) for r in traffic.top_404_hosts(_valid(spark, lines)).collect()] == [("a", 1), ("b", 0)]


def test_not_found_per_day_keeps_zero_days(spark):
    lines = [_line(day="01", code=200), _line(day="03", code=404)]
    got = sorted(tuple(r) for r in traffic.not_found_per_day(_valid(spark, lines)).collect())
    assert got == [(1, 0), (3, 1)]


def test_weekday_average_divides_by_dates_with_traffic(spark):
    lines = [_line(day="07")] * 3 + [_line(day="21")] * 2
    got = [tuple(r) for r in traffic.avg_requests_per_weekday(_valid(spark, lines)).collect()]
    assert got == [("Monday", 2)]


def test_filter_audit_counts(spark):
    lines = [_line(method="POST"), _line(method="GET"), _line(method="post"), "x", ""]
    tagged = _tagged(spark, lines)
    r = extract.filter_audit(tagged, extract_post()).first()
    assert (r.recognized, r.erroneous, r.filtered_out) == (3, 2, 2)
    kept = extract.filter_lines(tagged, extract_post()).collect()
    assert [k.value for k in kept] == [lines[0]]


def extract_post():
    from pyspark.sql import functions as F

    return F.col("method") == "POST"


def test_time_range_bounds_are_inclusive_instants(spark):
    start = datetime(1995, 8, 1, 4, 0, 0, tzinfo=timezone.utc)
    end = datetime(1995, 8, 1, 5, 0, 0, tzinfo=timezone.utc)
    lines = [
        _line(time="23:59:59", day="31", mon="Jul"),
        _line(time="00:00:00"),
        _line(time="01:00:00"),
        _line(time="01:00:01"),
        _line(time="04:00:00", off="+0000"),
    ]
    kept = extract.filter_lines(_tagged(spark, lines), extract.in_time_range(start, end)).collect()
    assert sorted(k.line_id for k in kept) == [1, 2, 4]


def test_empty_input(spark):
    tagged = _tagged(spark, [])
    c = ingest.ingest_counts(tagged).first()
    assert (c.total_lines, c.valid_lines, c.rejected_lines) == (0, 0, 0)
    assert traffic.unique_hosts(ingest.valid_records(tagged)).first().unique_hosts == 0
    assert traffic.requests_per_day(ingest.valid_records(tagged)).count() == 0


def test_rejected_sample_orders_by_text_then_id(spark):
    lines = ["b", "a", "a", _line(), "c"]
    got = [(r.line_id, r.raw_line) for r in ingest.rejected_sample(_tagged(spark, lines), n=3).collect()]
    assert got == [(1, "a"), (2, "a"), (0, "b")]


def test_duplicate_lines_count_copies_and_empty_texts(spark):
    lines = ["a", "b", "a", "", "", "c", "a"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")
    assert {tuple(r) for r in traffic.duplicate_lines(df).collect()} == {("a", 3, 0, 6), ("", 2, 3, 4)}
