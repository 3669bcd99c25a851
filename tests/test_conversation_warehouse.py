"""Linked conversation tables against a plain walk over the payloads."""

import json
from collections import Counter

from unfurl.plans import conversation_warehouse as cw


def plain_tables(events):
    latest = {}
    for seq, received, payload in events:
        try:
            document = json.loads(payload)
        except ValueError:
            continue
        for at, item in enumerate((document.get("data") or []) if isinstance(document, dict) else []):
            if isinstance(item, dict) and isinstance(item.get("conversation_id"), str):
                order = (received, seq, at)
                if item["conversation_id"] not in latest or latest[item["conversation_id"]][0] < order:
                    latest[item["conversation_id"]] = order, item
    found = {table: [] for table in ("conversations", *cw.LEVELS)}

    def walk(table, key, item):
        found[table].append(key)
        for below, (above, array) in cw.LEVELS.items():
            if above == table:
                for i, x in enumerate(item.get(array) or [] if isinstance(item.get(array), list) else []):
                    if isinstance(x, dict):
                        walk(below, (*key, i), x)

    for name, ((received, _, _), item) in latest.items():
        walk("conversations", (name, received.date()), item)
    return found


def check(spark, database, events):
    counts = cw.refresh_conversations(events, database).collect()
    wanted = plain_tables([tuple(r) for r in events.select("event_seq", "received_at", "payload").collect()])
    for table, keys in wanted.items():
        stored = spark.table(f"{database}.{table}")
        columns = ["conversation_id", "day", *[c for c in stored.columns if c not in ("conversation_id", "day", "fields")]]
        assert sorted(tuple(r) for r in stored.select(*columns).collect()) == sorted(keys), table
    assert {(r["table_name"], r["day"]): r["n_rows"] for r in counts} == Counter((t, k[1]) for t, keys in wanted.items() for k in keys)


def test_tables_of_the_topic(spark, sf001, database):
    events = spark.read.parquet(f"{sf001}/interaction_events.parquet")
    for _ in range(2):  # a second run changes nothing
        check(spark, database, events)
    assert spark.table(f"{database}.{cw.QUARANTINE}").count() > 0


def test_last_delivery_counts(spark, database):
    # conversations made up for the test
    def one(name, **fields):
        return {"conversation_id": name, **fields}

    people = [{"user_id": "u", "sessions": [{"metrics": [{"name": "t", "value": 2.50}, 7], "segments": None}, "odd", {"segments": [{}, {"end": None}]}]}, None, {}]
    payloads = [(1, "2025-01-02", {"data": [one("a", old=1), one("b", participants={}), one("b", participants=people, ani="+1"), one(5), "text"]}),
                (3, "2025-01-03", {"data": [one("a", participants=[])]}), (2, "2025-01-03", {"data": [one("a", participants=people)]}),
                (4, "2025-01-04", {"data": None}), (5, "2025-01-04", ["no object"])]
    rows = [(seq, day, json.dumps(p)) for seq, day, p in payloads] + [(6, "2025-01-05", '{"data": [{"conversation_id": "c"}]'), (7, "2025-01-05", "")]
    events = spark.createDataFrame(rows, "event_seq long, day string, payload string").selectExpr("event_seq", "timestamp(day) AS received_at", "payload")
    check(spark, database, events)
    assert {tuple(r) for r in spark.table(f"{database}.conversations").selectExpr("conversation_id", "fields['ani']").collect()} == {("a", None), ("b", "+1")}
    assert [r[0] for r in spark.table(f"{database}.metrics").select("fields.value").collect()] == ["2.5"]
    assert {r[0] for r in spark.table(f"{database}.{cw.QUARANTINE}").select("event_seq").collect()} == {6, 7}
    cw.refresh_conversations(events.limit(0), database).count()
