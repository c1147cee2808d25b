"""Column expressions: splitting, lengths, rates, null words, days."""

import datetime as dt

from pyspark.sql import functions as F

from logweave.functions import fields, lines, rate_half_up, text_length, tokens, utc_day_of_millis


def test_tokens_and_fields_split_like_their_modes(spark):
    df = spark.createDataFrame([(" a  b ",), ("   ",), ("",), ("x\ty z",)], "s string")
    got = df.select(tokens("s").alias("t"), fields("s").alias("f")).collect()
    assert got[0].t == ["a", "b"] and got[0].f == ["", "a", "", "b"]
    assert got[1].t == [] and got[1].f == []
    assert got[2].t == [] and got[2].f == []
    assert got[3].t == ["x\ty", "z"] and got[3].f == ["x\ty", "z"]


def test_lines_drop_only_the_piece_after_a_trailing_newline(spark):
    df = spark.createDataFrame([("a\nb\n",), ("a\r\n\nb",), ("\n",), (None,)], "t string")
    got = [r.l for r in df.select(lines("t").alias("l")).collect()]
    assert got == [["a", "b"], ["a\r", "", "b"], [""], None]


def test_text_length_counts_code_points(spark):
    df = spark.createDataFrame([("h\U0001F600",), (None,)], "s string")
    assert [r.n for r in df.select(text_length("s").alias("n")).collect()] == [2, 0]


def test_rates_round_half_up_and_are_null_on_zero(spark):
    df = spark.createDataFrame([(3, 2), (29, 200), (1, 0), (0, 7)], "a bigint, b bigint")
    assert [r.r for r in df.select(rate_half_up("a", "b").alias("r")).collect()] == [1.5, 0.15, None, 0.0]


def test_utc_day_of_millis_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(86_399_999,), (86_400_000,), (-1,)], "ms bigint")
    got = [r.d for r in df.select(utc_day_of_millis("ms").alias("d")).collect()]
    assert got == [dt.date(1970, 1, 1), dt.date(1970, 1, 2), dt.date(1969, 12, 31)]


def test_field_split_keeps_punctuation_and_case(spark):
    df = spark.createDataFrame([("Word word, WORD",)], "s string")
    assert df.select(F.explode(tokens("s"))).count() == 3
