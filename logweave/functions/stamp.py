"""Formatting instants as CLF stamps and wall clocks, without the session zone.

Spark's ``date_format`` renders through the session time zone.  A CLF stamp
must show the instant in the record's own offset, so these helpers shift the
epoch second by the offset and build the text from integer fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions.clf import MONTHS


def offset_seconds(utc_offset: Column) -> Column:
    """Seconds east of UTC of a ``+hhmm``/``-hhmm`` text."""
    sign = F.when(F.substring(utc_offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hh = F.substring(utc_offset, 2, 2).cast("int")
    mm = F.substring(utc_offset, 4, 2).cast("int")
    return (sign * (hh * 3600 + mm * 60)).cast("long")


def local_epoch(ts: Column, utc_offset: Column) -> Column:
    """Epoch second of the wall clock that ``ts`` shows at ``utc_offset``."""
    return F.unix_seconds(ts) + offset_seconds(utc_offset)


def wall_clock(ts: Column, utc_offset: Column) -> Column:
    """TIMESTAMP_NTZ wall clock of instant ``ts`` at ``utc_offset``."""
    return F.timestamp_add(
        "SECOND", local_epoch(ts, utc_offset), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )


def clf_stamp(ts: Column, utc_offset: Column) -> Column:
    """``dd/Mon/yyyy:HH:mm:ss +hhmm`` of ``ts`` in its own ``utc_offset``."""
    e = local_epoch(ts, utc_offset)
    secs = F.pmod(e, F.lit(86400))
    date = F.date_from_unix_date(((e - secs) / 86400).cast("int"))
    months = F.array(*[F.lit(m) for m in MONTHS])

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        two(F.dayofmonth(date)),
        F.lit("/"),
        months[F.month(date) - 1],
        F.lit("/"),
        F.lpad(F.year(date).cast("string"), 4, "0"),
        F.lit(":"),
        two(F.floor(secs / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(secs, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(secs, F.lit(60))),
        F.lit(" "),
        utc_offset,
    )
