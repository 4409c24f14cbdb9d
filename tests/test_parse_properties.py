"""The feed parser against a direct Python statement of its rules, on generated odd lines."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hourwise.schema import RAW_FIELDS
from hourwise.sources import feed

NULL_TOKENS = {"", "NULL", "null", "\\N", "N/A"}
INT_RE = re.compile(r"-?[0-9]+(\.0*)?")
DOUBLE_RE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
LIMITS = {"int": 2**31, "bigint": 2**63}


def clean(text):
    text = text.strip(" \t")
    if len(text) >= 2 and text[0] == '"' and text[-1] == '"':
        text = text[1:-1]
    return None if text in NULL_TOKENS else text


def parse(text, kind):
    if text is None:
        return None
    if kind in LIMITS:
        if not INT_RE.fullmatch(text):
            return None
        value = int(text.split(".")[0])
        return value if -LIMITS[kind] <= value < LIMITS[kind] else None
    if kind == "double":
        return float(text) if DOUBLE_RE.fullmatch(text) else None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    return None


def expected(line):
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return None
    fields = line.split(",")
    values, bad = [], 0
    for i, (_, dtype) in enumerate(RAW_FIELDS):
        text = clean(fields[i]) if i < len(fields) else None
        value = parse(text, dtype.simpleString())
        bad += text is not None and value is None
        values.append(value)
    return (*values, len(fields), bad)


# Made-up field texts for the test: valid values, defects and padding of every kind seen in drops.
pieces = st.sampled_from([
    "1", "-3", "7.0", "7.", "1.5", "x", "NA", "N/A", "NULL", "null", "\\N", "", "2011-01-05", "2011-02-30",
    "2011/01/05", "20110105", "0.25", "-1e3", ".5", "+2", "1e", "99999999999", "9999999999999999999",
    " 12", " 4 ", "\t5", '"6"', '" 7"', '"', "1 2",
])
lines = st.lists(pieces, min_size=0, max_size=20).map(",".join).flatmap(
    lambda body: st.sampled_from([body, body + "\r"]))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=1, max_size=30))
def test_parser_matches_rules(spark, body):
    header = ",".join(name for name, _ in RAW_FIELDS)
    rows = [(i, "f.csv", i + 1, text) for i, text in enumerate([header, *body])]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    got = {r.line_no: tuple(r)[2:] for r in feed.parse_feed_lines(df).collect()}
    want = {i + 2: expected(text) for i, text in enumerate(body)}
    want = {k: v for k, v in want.items() if v is not None}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == v, (body[k - 2], got[k], v)
