"""The Common Log Format grammar as Spark column expressions.

A line is valid when the whole line matches ``LINE_PATTERN`` and its stamp
reads as ``dd/Mon/yyyy:HH:mm:ss +hhmm`` with an English month abbreviation in
any letter case, a calendar date that exists, hour 0-23, minute and second
0-59 and an offset of at most 18:00.  Everything here is a JVM-side
expression, so a parse runs inside whole-stage code generation and never
leaves the executor.

Extraction makes one regular-expression pass per line: a ``regexp_replace``
whose pattern is "the whole CLF line, or else anything" rewrites a matching
line into its nine groups joined by newlines, and a non-matching line into
nine empty fields.  ``split`` then cuts the fields apart.  A line read from a
text file cannot hold a newline, and a matching line has a non-empty host, so
an empty first field means "no match".
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The access-log line grammar: host, identd, user, [stamp], "method endpoint
# protocol", status, size.  Java regex classes: \S is any non-whitespace
# character, \w an ASCII letter, digit or underscore.  The grammar must match
# the whole line, hence the \z anchor.
LINE_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*) *" (\d{3}) (\S+)\z'
)

# Combined Log Format: the same line, then the quoted referrer and user agent
# and, on some servers, the response time in microseconds.  A backslash escapes
# the character after it.  The possessive runs keep long fields off the stack.
_TO_QUOTE = r'[^"\\]*+(?:\\(?s:.)[^"\\]*+)*+'
_QUOTED_PAIR = f' "({_TO_QUOTE})" "({_TO_QUOTE})"' + r"(?: (\d+))?\z"
COMBINED_PATTERN = LINE_PATTERN[:-2] + _QUOTED_PAIR

# The stamp layout dd/Mon/yyyy:HH:mm:ss +hhmm, checked after the line matched.
STAMP_PATTERN = r"^\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+\-]\d{4}\z"

# English month abbreviations, January first; compared case-insensitively.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# English weekday names, Monday first (Spark's weekday() numbering).
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Largest offset from UTC a stamp may carry, in minutes (18:00).
MAX_OFFSET_MINUTES = 18 * 60


# The same grammar in a form that never backtracks into the request.  In
# LINE_PATTERN a failing line with a long endpoint makes the engine retry
# every split of the endpoint, which is quadratic in its length (query
# strings reach thousands of characters).  Here the endpoint and protocol
# are possessive runs of non-whitespace characters that stop before the
# fixed tail '" <3 digits> <size>' at the end of the line.  That tail can
# start at one position only (the size is the last whitespace-free run), so
# the runs take exactly the tokens the greedy grammar settles on, and a
# line matches one pattern exactly when it matches the other, with the same
# groups.
def _without_backtracking(end: str) -> str:
    """The line grammar in that form, for lines on which ``end`` follows the size."""
    uncaptured = re.sub(r"\((?!\?)", "(?:", end)
    token_char = r'(?:(?!" \d{3} \S++' + uncaptured + r")\S)"
    return (
        r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) '
        + f"({token_char}++)"
        + r"\s*+"
        + f"({token_char}*+)"
        + r' *+" (\d{3}) (\S+)'
        + end
    )


MATCH_PATTERN = _without_backtracking(r"\z")
COMBINED_MATCH_PATTERN = _without_backtracking(_QUOTED_PAIR)

_GROUPS = 9
_SEP = "\n"
_ANY = r"(?s:.*)\z"
_REPLACEMENT = _SEP.join(f"${i}" for i in range(1, _GROUPS + 1))

# Reject reasons.
PATTERN = "pattern"
TIMESTAMP = "timestamp"

RECORD_FIELDS = [
    "host",
    "client_identd",
    "user_id",
    "ts",
    "ts_local",
    "utc_offset",
    "method",
    "endpoint",
    "protocol",
    "response_code",
    "content_size",
]

COMBINED_FIELDS = [*RECORD_FIELDS, "referrer", "user_agent", "duration_us"]


def _whole_or_nothing(pattern: str) -> str:
    return f"^(?:{pattern[1:]})|^{_ANY}"


def line_fields(line: Column) -> Column:
    """Array of the nine CLF groups of ``line``; all empty when it does not match."""
    return F.split(F.regexp_replace(line, _whole_or_nothing(MATCH_PATTERN), _REPLACEMENT), _SEP, -1)


def combined_line_fields(line: Column) -> Column:
    """Array of the nine CLF groups of a Combined Log Format ``line``, its response time and its quoted fields.

    All are empty when the line does not match.  The quoted fields may hold
    line feeds, so they come last, as one element ``referrer" "user agent``.
    """
    groups = _SEP.join([_REPLACEMENT, f"${_GROUPS + 3}", f'${_GROUPS + 1}" "${_GROUPS + 2}'])
    return F.split(F.regexp_replace(line, _whole_or_nothing(COMBINED_MATCH_PATTERN), groups), _SEP, _GROUPS + 2)


def content_size(token: Column) -> Column:
    """The size token as a 64-bit integer; 0 for '-', decimals or overflow."""
    return F.when(
        token.rlike(r"^[+\-]?[0-9]+\z"), F.coalesce(token.try_cast("bigint"), F.lit(0))
    ).otherwise(F.lit(0))


def parse_stages(df: DataFrame, line: str, keep: list[str], combined: bool = False) -> DataFrame:
    """Add the parsed record of column ``line`` as ``__``-prefixed columns.

    Adds ``__valid``, ``__reason`` and ``__<field>`` for every record field
    (null unless valid).  Each step is its own projection so that every
    expensive expression (the line regex, the stamp regex, the calendar
    check) is evaluated once per row.  With ``combined``, lines must be in
    Combined Log Format and give its three further fields.
    """
    carry = [F.col(c) for c in keep] + [F.col(line)]
    f = F.col("__f")
    s1 = df.select(*carry, (combined_line_fields if combined else line_fields)(F.col(line)).alias("__f"))
    s2 = s1.select(
        *carry,
        f,
        (f[0] != F.lit("")).alias("__matched"),
    )
    s3 = s2.select(
        *carry,
        "__f",
        "__matched",
        F.when(F.col("__matched"), f[3]).alias("__stamp"),
    )
    s4 = s3.select(*carry, "__f", "__matched", "__stamp",
                   F.col("__stamp").rlike(STAMP_PATTERN).alias("__ok"))
    stamp, ok = F.col("__stamp"), F.col("__ok")

    def piece(pos: int, length: int) -> Column:
        return F.when(ok, F.substring(stamp, pos, length))

    month = F.array_position(
        F.array(*[F.lit(m.upper()) for m in MONTHS]), F.upper(piece(4, 3))
    ).cast("int")
    sign = F.when(piece(22, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    s5 = s4.select(
        *carry,
        "__f",
        "__matched",
        piece(1, 2).cast("int").alias("__d"),
        month.alias("__mo"),
        piece(8, 4).cast("int").alias("__y"),
        piece(13, 2).cast("int").alias("__h"),
        piece(16, 2).cast("int").alias("__mi"),
        piece(19, 2).cast("int").alias("__s"),
        piece(22, 5).alias("__off"),
        piece(25, 2).cast("int").alias("__off_mm"),
        (sign * (piece(23, 2).cast("int") * 60 + piece(25, 2).cast("int"))).alias("__off_min"),
    )
    c = F.col
    in_range = (
        (c("__mo") >= 1)
        & (c("__y") >= 1)
        & (c("__h") <= 23)
        & (c("__mi") <= 59)
        & (c("__s") <= 59)
        & (c("__off_mm") <= 59)
        & (F.abs(c("__off_min")) <= MAX_OFFSET_MINUTES)
    )
    wall = F.when(
        in_range,
        F.try_make_timestamp_ntz(c("__y"), c("__mo"), c("__d"), c("__h"), c("__mi"), c("__s")),
    )
    s6 = s5.select(*carry, "__f", "__matched", "__h", "__mi", "__s", "__off", "__off_min",
                   wall.alias("__wall"))
    valid = c("__wall").isNotNull()

    def rec(x: Column) -> Column:
        return F.when(c("__valid"), x)

    local_epoch = (
        F.unix_date(c("__wall").cast("date")).cast("long") * 86400
        + c("__h") * 3600 + c("__mi") * 60 + c("__s")
    )
    s7 = s6.select(
        *carry, "__f", "__wall", "__off", "__off_min", "__matched",
        (local_epoch - c("__off_min").cast("long") * 60).alias("__epoch"),
        valid.alias("__valid"),
    )
    reason = (
        F.when(~c("__matched"), F.lit(PATTERN))
        .when(~c("__valid"), F.lit(TIMESTAMP))
        .otherwise(F.lit(None).cast("string"))
    )
    referrer = F.regexp_extract(f[10], f"^{_TO_QUOTE}", 0)
    more = [
        rec(referrer).alias("__referrer"),
        rec(F.substring(f[10], F.length(referrer) + 4, F.length(f[10]))).alias("__user_agent"),
        rec(f[9].try_cast("bigint")).alias("__duration_us"),
    ]
    return s7.select(
        *carry,
        "__valid",
        reason.alias("__reason"),
        rec(f[0]).alias("__host"),
        rec(f[1]).alias("__client_identd"),
        rec(f[2]).alias("__user_id"),
        rec(F.timestamp_seconds(c("__epoch"))).alias("__ts"),
        c("__wall").alias("__ts_local"),
        rec(c("__off")).alias("__utc_offset"),
        rec(f[4]).alias("__method"),
        rec(f[5]).alias("__endpoint"),
        rec(f[6]).alias("__protocol"),
        rec(f[7].cast("int")).alias("__response_code"),
        rec(content_size(f[8])).alias("__content_size"),
        *(more if combined else []),
    )
