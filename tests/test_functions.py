"""Column expressions agree with plain-Python statements of the same rules on generated text."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.functions.bands import age_band_closed_left, age_band_closed_right, bucketize
from tallyframe.functions.numbers import decimal_number, finite_number, integer_number
from tallyframe.functions.text import CONTROL_AND_SPACE, normalized_review, space_tokens, trim_outer

PIECES = ["", " ", "\t", "\n", "\x01", "+", "-", ".", "e", "E", "1", "0", "9", "5", "x", "d", "NaN", "inf", "ố", "😊", ";"]
texts = st.lists(st.sampled_from(PIECES), max_size=6).map("".join)


def py_trim(s):
    return None if s is None else s.strip(CONTROL_AND_SPACE)


def py_finite(s):
    t = py_trim(s)
    if t is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def py_decimal(s):
    t = py_trim(s)
    return float(t) if t is not None and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t) else None


def py_int(s):
    t = py_trim(s)
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=40))
def test_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(
        trim_outer("s").alias("t"), finite_number("s").alias("f"), decimal_number("s").alias("d"),
        integer_number("s").alias("i"),
    ).collect()
    for v, r in zip(values, rows):
        assert r.t == py_trim(v)
        assert r.f == py_finite(v)
        assert r.d == py_decimal(v)
        assert r.i == py_int(v)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=' ,.!?:;()[]+-*/\r\n\tAbcÀẢ😊"', max_size=30), min_size=1, max_size=20))
def test_tokenizing_matches_python(spark, reviews):
    df = spark.createDataFrame([(v,) for v in reviews], "s string")
    rows = df.select(space_tokens(normalized_review("s")).alias("tokens")).collect()
    for v, r in zip(reviews, rows):
        cleaned = re.sub(r'[",.!?:;()\[\]+\-*/\r\n]', " ", v).strip(CONTROL_AND_SPACE).lower()
        assert r.tokens == [t for t in cleaned.split(" ") if t]


def test_bands_at_edges(spark):
    ages = [None, -1, 0, 17, 18, 19, 34, 35, 36, 49, 50, 51]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    rows = df.select(age_band_closed_right("age").alias("r"), age_band_closed_left("age").alias("l")).collect()
    assert [r.r for r in rows] == [None, "0-18", "0-18", "0-18", "0-18", "18-35", "18-35", "18-35", "35-50", "35-50", "35-50", "50+"]
    assert [r.l for r in rows] == ["Unknown", "<18", "<18", "<18", "18-34", "18-34", "18-34", "35-49", "35-49", "35-49", "50+", "50+"]
    price = spark.createDataFrame([(0.5,), (1.0,), (2.0,)], "p double")
    labels = [r.b for r in price.select(bucketize("p", [1.0], ["low", "high"], "left", "none").alias("b")).collect()]
    assert labels == ["low", "high", "high"]


LINE_PIECES = ["1", "2", " ", ",", "|", "Tide", "Ça", "(1990)", "\t", "Drama", ""]
lines = st.lists(st.sampled_from(LINE_PIECES), max_size=8).map("".join)


@settings(max_examples=20, deadline=None)
@given(st.lists(lines, min_size=1, max_size=12))
def test_catalogue_parsing_matches_python(spark, raw_lines):
    from tallyframe.plans.ratings import movie_catalog

    df = spark.createDataFrame([(i + 1, line) for i, line in enumerate(raw_lines)], "line_no bigint, line string")
    got = {r.movie_id: (r.title, r.genres, r.line_no) for r in movie_catalog(df).collect()}
    want = {}
    for no, line in enumerate(raw_lines, start=1):
        if line.count(",") < 2:
            continue
        first, last = line.index(","), line.rindex(",")
        movie = line[:first].strip(CONTROL_AND_SPACE)
        genres = [g.strip(CONTROL_AND_SPACE) for g in line[last + 1:].split("|")]
        want[movie] = (line[first + 1:last], [g for g in genres if g], no)
    assert got == want


REVIEW_WORDS = ["và", "Phòng", "SẠCH", "a", "b", "x;y", "tốt!", "(ok)", " ", "\t", "😊", "VÀ"]
review_texts = st.lists(st.sampled_from(REVIEW_WORDS), max_size=6).map(" ".join)
review_rows = st.lists(
    st.tuples(
        st.sampled_from(["1", "2", "id", None]),
        st.one_of(st.none(), review_texts),
        st.sampled_from(["ROOM", None]),
        st.sampled_from(["HOTEL"]),
        st.sampled_from(["positive", "negative"]),
    ),
    min_size=1,
    max_size=10,
)


@settings(max_examples=20, deadline=None)
@given(review_rows)
def test_review_cleaning_matches_python(spark, rows):
    from tallyframe.plans.reviews import reviews_clean

    # Made-up review rows.
    df = spark.createDataFrame(rows, "id string, review string, aspect string, category string, sentiment string")
    stop = spark.createDataFrame([("và",), ("x y",)], "stopword string")
    got = {(r.id, r.aspect, r.category, r.sentiment): r.words for r in reviews_clean(df, stop).collect()}
    grouped = {}
    for rid, text, aspect, category, sentiment in rows:
        if rid is None or text is None or rid == "id":
            continue
        cleaned = re.sub(r'[",.!?:;()\[\]+\-*/\r\n]', " ", text).strip(CONTROL_AND_SPACE).lower()
        tokens = [t for t in cleaned.split(" ") if t]
        kept = [(pos, t) for pos, t in enumerate(tokens) if t not in ("và", "x y")]
        grouped.setdefault((rid, aspect, category, sentiment), []).extend(kept)
    want = {k: [t for _, t in sorted(v)] for k, v in grouped.items() if v}
    assert got == want
