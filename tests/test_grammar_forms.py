"""The backtrack-free line pattern accepts the same lines, with the same groups, as the grammar.

Lines are generated for the test from an alphabet of the characters that
decide the request split: spaces, tabs, quotes, digits and letters.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from logweave.functions import clf


def _py(pattern: str) -> re.Pattern:
    # Python spells the end-of-input anchor \Z; ASCII makes \s, \S, \w, \d match Java's classes.
    return re.compile(pattern.replace(r"\z", r"\Z"), re.ASCII)


GRAMMAR = _py(clf.LINE_PATTERN)
FAST = _py(clf.MATCH_PATTERN)
COMBINED_GRAMMAR = _py(clf.COMBINED_PATTERN)
COMBINED_FAST = _py(clf.COMBINED_MATCH_PATTERN)

PREFIX = 'h - - [01/Aug/1995:00:00:01 -0400] "'
request_chars = st.sampled_from(list('ab/?= \t"12HTP.0-'))
requests = st.text(request_chars, min_size=0, max_size=30)
tails = st.sampled_from(['" 200 1', '" 200 -', '"  200 1', '" 20 1', '" 200 1 ', '" 404 12.5', ' 200 1', '"'])


def _groups(p: re.Pattern, line: str):
    m = p.match(line)
    return None if m is None else m.groups()


@settings(max_examples=3000, deadline=None)
@given(requests, tails)
def test_same_outcome_and_groups(request, tail):
    line = PREFIX + request + tail
    assert _groups(FAST, line) == _groups(GRAMMAR, line)


quoted = st.text(st.sampled_from(list('a" \\\n12')), max_size=8)


@settings(max_examples=3000, deadline=None)
@given(requests, tails, quoted, quoted, st.sampled_from(["", " 12", " ", " x"]))
def test_same_outcome_with_quoted_fields(request, tail, referrer, agent, duration):
    line = f'{PREFIX}{request}{tail} "{referrer}" "{agent}"{duration}'
    assert _groups(COMBINED_FAST, line) == _groups(COMBINED_GRAMMAR, line)


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(['" 200 5', ' "a" "b"', '"', " ", "x", '" 200 " 200 5', ' "" ""', "\\"]), max_size=9))
def test_same_outcome_where_requests_look_like_line_ends(parts):
    line = f"{PREFIX}GET /{''.join(parts)}"
    assert _groups(COMBINED_FAST, line) == _groups(COMBINED_GRAMMAR, line)


@settings(max_examples=500, deadline=None)
@given(st.text(st.sampled_from(list(' "ab1[]/:-+\t')), max_size=60))
def test_same_outcome_on_arbitrary_text(text):
    assert _groups(FAST, text) == _groups(GRAMMAR, text)


def test_long_rejected_endpoint_is_fast():
    line = PREFIX + "GET /" + "a" * 20000 + ' x HTTP/1.0" 200 1'
    assert FAST.match(line) is None
