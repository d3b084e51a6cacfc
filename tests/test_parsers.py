"""The strict text parsers against a plain-Python statement of the same rules,
on generated strings full of near-misses (signs, blanks, exponents, commas,
NaN, impossible dates, other layouts)."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelens.functions.parsing import any_timestamp, iso_timestamp, strict_bigint, strict_double

PIECES = ["1", "12", "007", "-", "+", ".", "5", "e", "E3", ",", " ", "NaN", "inf", "x", "9" * 20,
          "2023-01-05", "T", "08:14:00", ".000", "Z", "02/30/2023", " 01:04:05 PM", "2022-13-01",
          "2022-01-02 13:04:05", ":", "\t"]
texts = st.lists(st.sampled_from(PIECES), min_size=0, max_size=5).map("".join)


def py_bigint(s):
    t = s.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
        return v if -(2**63) <= v < 2**63 else None
    return None


def py_double(s):
    t = s.strip(" ")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        v = float(t)
        return v if math.isfinite(v) else None
    return None


def _ts(t, rx, fmt):
    if re.fullmatch(rx, t):
        try:
            return dt.datetime.strptime(t, fmt)
        except ValueError:
            return None
    return None


def py_iso(s):
    return _ts(s.strip(" "), r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}", "%Y-%m-%dT%H:%M:%S.%f")


def py_any(s):
    t = s.strip(" ")
    for rx, fmt in [(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}", "%Y-%m-%dT%H:%M:%S.%f"),
                    (r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)", "%m/%d/%Y %I:%M:%S %p"),
                    (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S")]:
        v = _ts(t, rx, fmt)
        if v is not None or re.fullmatch(rx, t):
            return v
    return None


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=50, max_size=200))
def test_parsers_agree_with_the_rules(spark, values):
    values += ["2023-01-05T08:14:00.000", " 600 ", "12.5", "6,55", "1e3", "-0", "+7", ".5", "5.", "12e512",
               "01/02/2022 01:04:05 PM", "2022-02-30T00:00:00.000", "2022-01-02 13:04:05", ""]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", strict_bigint("s").alias("b"), strict_double("s").alias("d"),
                     iso_timestamp("s").alias("i"), any_timestamp("s").alias("a")).collect()
    for r in rows:
        s = r["s"]
        assert r["b"] == py_bigint(s), s
        want_d = py_double(s)
        assert (r["d"] is None) == (want_d is None), (s, r["d"], want_d)
        assert r["d"] is None or math.isclose(r["d"], want_d), s
        assert r["i"] == py_iso(s), s
        assert r["a"] == py_any(s), s


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(0, 10**6)), min_size=20, max_size=200))
def test_rounding_is_exact_half_away_from_zero(spark, pairs):
    from fractions import Fraction

    from ridelens.functions.measures import round_ratio_2dp
    pairs += [(1, 2), (-1, 2), (5, 10), (-5, 10), (15, 10), (0, 3)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = df.select("n", "d", round_ratio_2dp("n", "d").alias("r")).collect()
    for n, d, r in got:
        if d == 0:
            assert r is None
            continue
        q = Fraction(abs(n), d)
        hundredths = int(q + Fraction(1, 2))
        want = (hundredths if n >= 0 else -hundredths) / 100
        assert r == want, (n, d, r, want)
