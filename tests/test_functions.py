import datetime as dt

import pytest
from pyspark.sql import functions as F

from unfurl.functions.dates import parse_utc_timestamp, utc_date, utc_hour_start, utc_period
from unfurl.functions.json import is_json_text, is_real_timestamp, is_timestamp_like, starts_with_object
from unfurl.functions.text import clean_name, row_fingerprint, split_token, text_after_first


def test_split_token(spark):
    df = spark.createDataFrame([("maven:org.x:core",), ("zlib",), ("npm:",), ("",), (None,), ("a.b:c",)], "n string")
    out = df.select(split_token("n", ":", 0).alias("m"), split_token("n", ":", 1).alias("l"),
                    text_after_first("n", ":").alias("r")).collect()
    assert [tuple(r) for r in out] == [
        ("maven", "org.x", "org.x:core"), ("zlib", None, None), ("npm", "", ""), ("", None, None),
        (None, None, None), ("a.b", "c", "c")]


def test_split_token_treats_separator_literally(spark):
    df = spark.createDataFrame([("a.b.c",), ("a|b",)], "n string")
    out = df.select(split_token("n", ".", 1).alias("x"), split_token("n", "|", 1).alias("y")).collect()
    assert [tuple(r) for r in out] == [("b", None), (None, "b")]


def test_fingerprint_keeps_its_ambiguity(spark):
    df = spark.createDataFrame([("a:b", "c"), ("a", "b:c"), (None, None), ("", None)], "x string, y string")
    fp = [r[0] for r in df.select(row_fingerprint("x", "y")).collect()]
    assert fp[0] == fp[1]
    one = [r[0] for r in df.select(row_fingerprint("x")).collect()]
    assert one[2] == one[3] == "d41d8cd98f00b204e9800998ecf8427e"


@pytest.mark.parametrize("name,clean", [
    ("Unit Price (USD)", "Unit_Price_USD"), ("_id", "id"), ("a.b", "a_b"), ("x__y", "x_y"),
    ("[a]-b", "a_b"), ("Keep", "Keep")])
def test_clean_name(name, clean):
    assert clean_name(name) == clean


def test_json_text_rules(spark):
    # made-up texts for the test, some deliberately broken
    cases = [('{"a": 1}', True), ('  [1, 2] \n', True), ("[1] and [2]", False), ('{"a":1} xx', False),
             ('{"a":', False), ("plain text", False), ('"str"', False), ("42", False),
             ('{"a":1}{"b":2}', False), ('{"a":1}]', False), ("", False), (None, False)]
    df = spark.createDataFrame(cases, "t string, want boolean")
    got = df.select(is_json_text("t").alias("g"), "want").collect()
    assert all(r.g == r.want for r in got), got


def test_json_value_rules(spark):
    from unfurl.functions.json import is_json_value
    cases = [("42", True), (' "s" ', True), ("null", True), ("[1] and [2]", False), ("1, 2", False),
             ("", False), ("   ", False), ("heartbeat 1", False), ('{"a":1},0] junk', False), ("1],[2", False), ('{"a": [1, {}]}', True)]
    df = spark.createDataFrame(cases, "t string, want boolean")
    assert all(r.g == r.want for r in df.select(is_json_value("t").alias("g"), "want").collect())


def test_starts_with_object(spark):
    df = spark.createDataFrame([("\n\n {",), ("[{}]",), (None,)], "t string")
    assert [r[0] for r in df.select(starts_with_object("t")).collect()] == [True, False, False]


def test_timestamp_rules(spark):
    cases = [("2025-01-02T03:04:05", True, True), ("2025-01-02 03:04:05.678000+00:00", True, True),
             ("2025-01-02", False, False), ("2025-13-45 99:99:99", True, False),
             ("2025-02-30 10:00:00", True, False), (None, False, False), ("x2025-01-02 03:04:05", False, False)]
    df = spark.createDataFrame(cases, "t string, loose boolean, real boolean")
    got = df.select(is_timestamp_like("t").alias("a"), F.coalesce(is_real_timestamp("t"), F.lit(False)).alias("b"),
                    "loose", "real").collect()
    assert all(r.a == r.loose and r.b == r.real for r in got), got


def test_parse_utc_timestamp_forms(spark):
    df = spark.createDataFrame([("2025-01-02 03:04:05.678000+00:00",), ("2025-01-02T03:04:05.678Z",),
                                ("2025-01-02",), ("2025-13-02 99:04:05",), ("2025-01-02 03:04:05.678000+02:00",)],
                               "t string")
    got = [r[0] for r in df.select(F.unix_micros(parse_utc_timestamp("t"))).collect()]
    base = int(dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got == [base + 678000, base + 678000, None, None, None]


def test_utc_periods_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(1735700400000000,)], "us long").select(F.timestamp_micros("us").alias("ts"))
        # 2025-01-01 03:00:00 UTC is still 2024-12-31 in Sao Paulo
        r = df.select(utc_date("ts").cast("string").alias("d"), utc_period("ts").alias("p"),
                      F.unix_micros(utc_hour_start("ts")).alias("h")).first()
        assert (r.d, r.p, r.h) == ("2025-01-01", "202501", 1735700400000000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_json_text_is_strict(spark):
    from unfurl.functions.json import is_json_text
    # made up for the test: near misses that lenient parsers accept
    cases = {'{"a":1}': True, ' [1, 2] ': True, "{'a':1}": False, '{"a":"x\ny"}': False, '{"a":1},0] junk': False,
             '{"a":1}],[0': False, '[1] and [2]': False, '{"a":1,"a":2}': True, "1": False, '{"a":NaN}': False}
    rows = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r["t"]: r["ok"] for r in rows.select("t", is_json_text("t").alias("ok")).collect()} == cases


def test_timestamps_need_all_digits_of_a_second(spark):
    from unfurl.functions.dates import parse_utc_timestamp
    cases = {"2025-01-02 03:04:05.678000+00:00": True, "2025-01-02T03:04:05.678Z": True,
             "2025-01-02 03:04:05.1+00:00": False, "2025-01-02T03:04:05.67Z": False}
    rows = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r["t"]: r["ok"] for r in rows.select("t", parse_utc_timestamp("t").isNotNull().alias("ok")).collect()} == cases
