"""Column functions on odd values."""

import datetime

from pyspark.sql import functions as F

from savant.functions.columns import ascii_label, split_tags, to_day, xml_unescape


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


def test_split_tags(spark):
    cases = {
        "<a><b>": ["a", "b"],
        "": [],
        None: [],
        "<>": [],
        "<a><>": ["a"],
        "< a >": [" a "],
        "<a><a>": ["a", "a"],
        "<c#><café><k++>": ["c#", "café", "k++"],
        "<a> <b>": ["a> <b"],
        "  <Java>  ": ["Java"],
    }
    for raw, expected in cases.items():
        assert one(spark, split_tags, raw) == expected, raw


def test_xml_unescape(spark):
    cases = {
        "plain": "plain",
        "&lt;a&gt;": "<a>",
        "&amp;lt;": "&lt;",
        "a &amp; &quot;b&quot; &apos;c&apos;": "a & \"b\" 'c'",
        "caf&#xE9;": "café",
        "caf&#233; &amp;#233;": "café &#233;",
        "line&#xA;break": "line\nbreak",
    }
    for raw, expected in cases.items():
        assert one(spark, xml_unescape, raw) == expected, raw


def test_to_day(spark):
    assert one(spark, to_day, "2014-04-17T23:59:59.999") == datetime.date(2014, 4, 17)
    assert one(spark, to_day, "2012-02-29T01:00:00.000") == datetime.date(2012, 2, 29)
    assert one(spark, to_day, "2014-02-30T08:34:43.888") is None
    assert one(spark, to_day, "2014-2-3T08:00:00") is None
    assert one(spark, to_day, "garbage") is None


def test_ascii_label(spark):
    assert one(spark, ascii_label, "crème-brûlée") == "crme-brle"
    assert one(spark, ascii_label, "naïve bayes") == "nave bayes"
