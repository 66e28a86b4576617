"""Scalar text functions: golden values, odd inputs, and laws checked against plain Python."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st

from insiderscan.functions import text as T


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_strip_text_removes_unicode_white_space(spark):
    assert one(spark, T.strip_text("v"), "\t  a b \r\n　") == "a b"
    assert one(spark, T.strip_text("v"), " \t ") == ""
    assert one(spark, T.strip_text("v"), None) is None


def test_join_texts_drops_only_leading_empty(spark):
    df = spark.createDataFrame([(["", "a", "", "b"],), ([" ", ""],), (None,)], "v array<string>")
    got = [r["r"] for r in df.select(T.join_texts("v").alias("r")).collect()]
    assert got == ["a\n\nb", "", None]


def test_split_pick_golden(spark):
    assert one(spark, T.split_pick("v", " ", [0, -1], "-"), "a b c") == "-a-c"
    assert one(spark, T.split_pick("v", " ", [5], ""), "a b") == ""
    assert one(spark, T.split_pick("v", "/", [2, -1], "#"), "a/b/c") == "#c#c"
    assert one(spark, T.split_pick("v", "(", [1], ""), "Acme Corp (ABC)") == "ABC)"


def test_ascii_only_and_date_token(spark):
    assert one(spark, T.ascii_only("v"), "café Zoë 1") == "caf Zo 1"
    assert one(spark, T.date_token("v"), "2020-09-11 16:05:00") == "2020-09-11"
    assert one(spark, T.date_token("v"), " 2020") == ""
    assert one(spark, T.date_token("v"), "2020-09-11") == "2020-09-11"


def test_scale_thousands(spark):
    df = spark.createDataFrame([("1250",), ("1.5",), ("",), ("N/A",), ("1,250",), (None,), ("-3",),
                                ("9223372036854775807",)], "v string")
    got = [r["r"] for r in df.select(T.scale_thousands("v").alias("r")).collect()]
    assert got == [1250000, None, None, None, None, None, -3000, None]


def test_reformat_date(spark):
    expr = T.reformat_date("v", ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd"], "yyyyMMdd")
    df = spark.createDataFrame([("2023-12-14 10:32:00",), ("2023-12-14",), ("14/12/2023",), (None,)], "v string")
    assert [r["r"] for r in df.select(expr.alias("r")).collect()] == ["20231214", "20231214", None, None]


def test_remove_patterns(spark):
    expr = T.remove_patterns("v", [",", "\\s"], "N/A")
    df = spark.createDataFrame([("1,234 567",), ("N/A",), ("\t12 ",), (None,)], "v string")
    assert [r["r"] for r in df.select(expr.alias("r")).collect()] == ["1234567", "", "12", None]


def test_plain_decimal(spark):
    df = spark.createDataFrame([("12.5",), ("1,000",), ("F1",), ("",), ("-3",), (".5",)], "v string")
    got = [r["r"] for r in df.select(T.plain_decimal("v").alias("r")).collect()]
    assert [None if g is None else float(g) for g in got] == [12.5, None, None, None, -3.0, 0.5]


alphabet = st.sampled_from(list(string.ascii_letters + "/ .|") + ["\t", " ", " ", "\r", "\x1c", "é"])
texts = st.lists(st.text(alphabet=alphabet, max_size=12), min_size=1, max_size=25)


def py_split_pick(s, delimiter, indexes, join_char):
    parts = s.split(delimiter)
    out = ""
    for i in indexes:
        try:
            out += join_char + parts[i].strip()
        except IndexError:
            out += join_char
    return out


@settings(max_examples=15, deadline=None)
@given(texts)
def test_text_functions_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", T.strip_text("v").alias("s"), T.strip_text(T.strip_text("v")).alias("ss"),
                     T.split_pick("v", "/", [1, -1, 7], "#").alias("p"),
                     T.ascii_only("v").alias("a")).collect()
    for r in rows:
        assert r["s"] == r["v"].strip()
        assert r["ss"] == r["s"]
        assert r["p"] == py_split_pick(r["v"], "/", [1, -1, 7], "#")
        assert r["a"] == "".join(ch for ch in r["v"] if ord(ch) < 128)
