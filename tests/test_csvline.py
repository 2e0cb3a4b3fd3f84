"""Splitting lines: the four modes side by side, CR handling, long values, and CSV round trips."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadwright.functions import csvline

# Line, plain split with quotes deleted, plain split, exact split (None = fails),
# and quote-aware (None = rejected).
CASES = [
    ("x,y", ("x", "y"), ("x", "y"), ("x", "y"), ("x", "y")),
    ('x,"p, q"', ("x", "p"), ("x", '"p'), None, ("x", "p, q")),
    ('x,"a""b"', ("x", "ab"), ("x", '"a""b"'), ("x", '"a""b"'), ("x", 'a"b')),
    ("x", ("x", None), ("x", None), None, None),
    ("x,y,z", ("x", "y"), ("x", "y"), None, None),
    ("x,", ("x", ""), ("x", ""), ("x", ""), ("x", "")),
    ("x, y", ("x", " y"), ("x", " y"), ("x", " y"), ("x", " y")),
    ("", ("", None), ("", None), None, None),
    ('x,"unclosed', ("x", "unclosed"), ("x", '"unclosed'), ("x", '"unclosed'), None),
    ("x,y\r", ("x", "y"), ("x", "y"), ("x", "y"), ("x", "y")),
]


@pytest.fixture(scope="module")
def split(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, line string")
    text = csvline.strip_cr(F.col("line"))
    tokens = csvline.csv_tokens(text)
    out = df.select(
        "i",
        csvline.split_stripped(F.col("line")).alias("stripped"),
        csvline.split_plain(F.col("line")).alias("plain"),
        csvline.reject_reason(text, tokens, 2).alias("reason"),
        csvline.csv_field(tokens, 0).alias("f0"),
        csvline.csv_field(tokens, 1).alias("f1"),
    )
    return {r.i: r for r in out.collect()}


def pad(parts):
    return parts[0], parts[1] if len(parts) > 1 else None


@pytest.mark.parametrize("i", range(len(CASES)))
def test_split_modes(split, i):
    line, stripped, plain, exact, quoted = CASES[i]
    r = split[i]
    assert pad(r.stripped) == stripped
    assert pad(r.plain) == plain
    assert (len(r.plain) == 2) == (exact is not None)
    if quoted is None:
        assert r.reason is not None
    else:
        assert r.reason is None
        assert (r.f0, r.f1) == quoted


def test_reject_reasons(spark):
    lines = ["", '"open', "a,b,c", "a,b", 'a,"b""', '"a"b,c']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    tokens = csvline.csv_tokens(F.col("line"))
    got = [r.reason for r in df.select(csvline.reject_reason(F.col("line"), tokens, 2).alias("reason")).collect()]
    assert got == ["empty_line", "unclosed_quote", "wrong_width", None, "unclosed_quote", None]


def test_text_after_closing_quote_is_kept(spark):
    df = spark.createDataFrame([('"a"b,c',)], "line string")
    tokens = csvline.csv_tokens(F.col("line"))
    r = df.select(csvline.csv_field(tokens, 0).alias("a"), csvline.csv_field(tokens, 1).alias("b")).first()
    assert (r.a, r.b) == ("ab", "c")


def test_long_quoted_value_is_kept_whole(spark):
    value = "street, " * 5000
    df = spark.createDataFrame([(f'name,"{value}"',)], "line string")
    tokens = csvline.csv_tokens(F.col("line"))
    r = df.select(csvline.reject_reason(F.col("line"), tokens, 2).alias("reason"),
                  csvline.csv_field(tokens, 1).alias("v")).first()
    assert r.reason is None and r.v == value


def test_first_field(spark):
    df = spark.createDataFrame([('"The Mill" House,x',), ("",), ("abc\r",)], "line string")
    got = [r.f for r in df.select(csvline.first_field(F.col("line")).alias("f")).collect()]
    assert got == ['"The Mill" House', "", "abc"]


texts = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\r\né')), max_size=8))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(texts, texts), min_size=1, max_size=6))
def test_csv_line_round_trips(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    line = csvline.csv_line(F.col("a"), F.col("b"))
    tokens = csvline.csv_tokens(line)
    out = df.select(
        csvline.reject_reason(line, tokens, 2).alias("reason"),
        csvline.csv_field(tokens, 0).alias("a"),
        csvline.csv_field(tokens, 1).alias("b"),
    ).collect()
    for (a, b), r in zip(pairs, out):
        assert r.reason is None
        assert (r.a, r.b) == (a or "", b or "")


lines = st.text(alphabet=st.sampled_from(list('ab ,"\r')), max_size=12)


@settings(max_examples=40, deadline=None)
@given(st.lists(lines, min_size=1, max_size=8), st.integers(min_value=1, max_value=3))
def test_accepts_agrees_with_reject_reason(spark, texts, width):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    text = csvline.strip_cr(F.col("line"))
    out = df.select(
        csvline.accepts(text, width).alias("ok"),
        csvline.reject_reason(text, csvline.csv_tokens(text), width).alias("reason"),
    ).collect()
    for r in out:
        assert r.ok == (r.reason is None)


@pytest.mark.parametrize("sep", ["\t", "|", ";"])
def test_other_separators(spark, sep):
    line = f'a{sep}"b{sep} c"{sep}'
    df = spark.createDataFrame([(line,), (f"x{sep}y",)], "line string")
    tokens = csvline.csv_tokens(F.col("line"), sep)
    out = df.select(
        csvline.accepts(F.col("line"), 3, sep).alias("ok3"),
        csvline.reject_reason(F.col("line"), tokens, 3, sep).alias("reason"),
        csvline.csv_field(tokens, 1).alias("f1"),
        F.size(csvline.split_plain(F.col("line"), sep)).alias("plain"),
        csvline.csv_line(F.lit(f"p{sep}q"), F.lit("r"), sep=sep).alias("written"),
    ).collect()
    assert (out[0].ok3, out[0].reason, out[0].f1, out[0].plain) == (True, None, f"b{sep} c", 4)
    assert (out[1].ok3, out[1].reason) == (False, "wrong_width")
    assert out[0].written == f'"p{sep}q"{sep}r'
