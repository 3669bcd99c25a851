"""How many conversations are open at once, to plan staff and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unfurl.functions.dates import utc_date, utc_hour_start
from unfurl.operators.lineage import materialize
from unfurl.plans.conversations import DURATIONS_SQL, conversation_durations
from unfurl.sources.tables import read_table

_DAY = 86_400_000_000


def peak_open_conversations(durations: DataFrame) -> DataFrame:
    """The largest number of conversations open at one instant of each UTC day on which one starts, and the first such instant.

    Conversations count from their start up to, but not at, their end; those without both times, or that don't end after they
    start, are left out. Starts and ends become changes of one running count. Each hour counts by itself, from the sum of all
    hours before it, so only one row an hour is ever summed in one task.
    """
    start, end = F.unix_micros("conversation_start"), F.unix_micros("conversation_end")

    def change(at, by, started):
        return F.struct(at.alias("at"), F.lit(by).alias("change"), F.lit(started).alias("started"))

    # midnight changes nothing, but is an instant at which conversations of earlier days may be open
    changes = durations.where(end > start).select(F.inline(F.array(change(start, 1, 1), change(end, -1, 0), change(start - F.pmod(start, F.lit(_DAY)), 0, 0))))
    instants = materialize(changes.groupBy("at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
                           .withColumn("hour", utc_hour_start(F.timestamp_micros("at"))))
    hours = instants.groupBy("hour").agg(F.sum("change").alias("change"))
    before = hours.select("hour", F.coalesce(F.sum("change").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    counted = instants.withColumn("running", running).join(before, "hour").select(
        utc_date("hour").alias("day"), "started", F.struct((F.col("before") + F.col("running")).alias("open"), (-F.col("at")).alias("earlier")).alias("peak"))
    days = counted.groupBy("day").agg(F.sum("started").alias("n_started"), F.max("peak").alias("peak")).where("n_started > 0")
    return days.select("day", "n_started", F.col("peak.open").alias("peak_open"), F.timestamp_micros(-F.col("peak.earlier")).alias("peak_at"))


def peak_open_conversations_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Peaks of open conversations over the latest delivery of every conversation."""
    return peak_open_conversations(conversation_durations(read_table(spark, root, "interaction_events")))


PEAK_OPEN_CONVERSATIONS_SQL = f"""
WITH c AS MATERIALIZED (SELECT conversation_start AS s, conversation_end AS e FROM ({DURATIONS_SQL}) d WHERE conversation_end > conversation_start),
instants AS (SELECT s AS t FROM c UNION SELECT date_trunc('day', s) FROM c),
counted AS (SELECT t, (SELECT count(*) FROM c WHERE s <= t AND e > t) AS n FROM instants)
SELECT t::DATE AS day, (SELECT count(*) FROM c WHERE s::DATE = t::DATE) AS n_started, n AS peak_open, t AS peak_at
FROM counted QUALIFY row_number() OVER (PARTITION BY t::DATE ORDER BY n DESC, t) = 1
"""
