"""Peaks of open conversations, on times made up for the test."""

import datetime as dt

from unfurl.plans.conversation_load import peak_open_conversations


def at(day, hour=0, minute=0):
    return dt.datetime(2025, 3, day, hour, minute)


def peaks(spark, *times):
    rows = spark.createDataFrame(times, "conversation_start timestamp, conversation_end timestamp")
    return [tuple(r) for r in peak_open_conversations(rows).orderBy("day").collect()]


def test_conversations_that_stay_open_over_days(spark):
    found = peaks(spark, (at(1, 10), at(4, 12)), (at(1, 11), at(2)), (at(1, 12), at(2, 0, 1)), (at(3, 13), at(3, 14)), (at(4, 12), at(4, 13)))
    assert found == [(dt.date(2025, 3, 1), 3, 3, at(1, 12)), (dt.date(2025, 3, 3), 1, 2, at(3, 13)), (dt.date(2025, 3, 4), 1, 1, at(4))]


def test_end_meets_start_and_rows_without_length(spark):
    found = peaks(spark, (at(1, 1), at(1, 2)), (at(1, 2), at(1, 3)), (at(1, 2), at(1, 2)), (at(1, 3), at(1, 1)), (None, at(1)), (at(1), None))
    assert found == [(dt.date(2025, 3, 1), 2, 1, at(1, 1))]
    assert peaks(spark, (None, None)) == []
