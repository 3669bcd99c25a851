"""Conversations as linked tables, one for each level of nesting.

A flat table of nested records repeats every metric for every segment beside it. Here each array becomes a table of its own,
whose rows name their conversation and the positions of the objects around them, so tables can be joined where that is wanted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unfurl.functions.dates import utc_date
from unfurl.functions.json import is_json_value
from unfurl.functions.variant import varray, vtext
from unfurl.operators.lineage import staged
from unfurl.plans.conversation_schema import json_payloads

# table -> (table that holds the objects around, array in them)
LEVELS = {
    "participants": ("conversations", "participants"),
    "sessions": ("participants", "sessions"),
    "metrics": ("sessions", "metrics"),
    "segments": ("sessions", "segments"),
}
QUARANTINE = "conversation_quarantine"


def latest_conversations(events: DataFrame) -> DataFrame:
    """The last delivered object of each conversation: ``(conversation_id, day, received_at, event_seq, item)``.

    The latest ``received_at`` counts, then the larger ``event_seq``, then the later position in the payload. Objects without a text as id, and payloads that are
    not exactly one JSON value, are left out. Each task keeps one object for an id before they are shuffled.
    """
    found = json_payloads(events).select("received_at", "event_seq", F.posexplode(varray("v", "$.data")).alias("position", "item")) \
        .withColumn("conversation_id", vtext("item", "$.conversation_id")).where("conversation_id IS NOT NULL")
    order = F.struct("received_at", "event_seq", "position")
    return found.groupBy("conversation_id").agg(F.max(order).alias("last"), F.max_by("item", order).alias("item")) \
        .select("conversation_id", utc_date("last.received_at").alias("day"), "last.received_at", "last.event_seq", "item")


def _is_object(item: str) -> Column:
    return F.schema_of_variant(item).startswith("OBJECT")


def _own_fields(item: str, *arrays: str) -> Column:
    """An object's fields as text, without the arrays that have tables of their own."""
    fields = F.map_filter(F.try_variant_get(item, "$", "map<string,variant>"), lambda key, _: ~key.isin(*arrays) if arrays else F.lit(True))
    return F.transform_values(fields, lambda _, value: F.try_variant_get(value, "$", "string"))


def split_conversations(latest: DataFrame) -> dict[str, DataFrame]:
    """The five linked tables, by name.

    Each row has its conversation's id and day, the positions that lead to it (``participant``, ``session`` and so on, from
    0), and its own ``fields`` as text. Elements that are no objects give no row, but count as positions.
    """
    objects, keys = {"conversations": latest.select("conversation_id", "day", "item")}, {"conversations": ["conversation_id", "day"]}
    for table, (above, array) in LEVELS.items():
        position = table.removesuffix("s")
        objects[table] = objects[above].select(*keys[above], F.posexplode(varray("item", f"$.{array}")).alias(position, "item")).where(_is_object("item"))
        keys[table] = [*keys[above], position]
    return {table: rows.select(*keys[table], _own_fields("item", *[a for above, a in LEVELS.values() if above == table]).alias("fields"))
            for table, rows in objects.items()}


def refresh_conversations(events: DataFrame, database: str) -> DataFrame:
    """Write the five tables and the messages that can't be read (``conversation_quarantine``); return rows for each table and day.

    The tables are written anew from all ``events``, so a run that is repeated, or started again after a stop, gives the same tables.
    Their files follow each other by day, so that reading some days skips the other files.
    """
    events.where(~is_json_value("payload")).write.mode("overwrite").saveAsTable(f"{database}.{QUARANTINE}")
    counts = []
    for table, rows in split_conversations(staged(latest_conversations(events))).items():
        name = f"{database}.{table}"
        rows.repartitionByRange("day", "conversation_id").sortWithinPartitions("day").write.mode("overwrite").saveAsTable(name)
        counts.append(events.sparkSession.table(name).groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(table).alias("table_name"), "day", "n_rows"))
    return reduce(DataFrame.unionAll, counts)
