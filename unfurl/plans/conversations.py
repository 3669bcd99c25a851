"""Contact-centre conversation records received as JSON messages on a topic.

A message's ``payload`` is normally ``{"data": [conversation, ...]}``. A
payload counts as valid when it is exactly one JSON value; valid payloads
are parsed once into a VARIANT and navigated with ``try_variant_get``, so a
drifting or dirty field yields NULL for that field instead of losing the
record. A redelivery repeats the payload text under a new ``event_seq``;
jobs that count conversations keep the first delivery of each payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions.dates import parse_utc_timestamp, utc_date
from unfurl.functions.json import is_json_text, is_timestamp_like
from unfurl.functions.variant import json_kind, varray, vget, vnumber, vtext
from unfurl.operators.parallel import spread
from unfurl.sources.tables import read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "interaction_events")


def payload_key(payload: str = "payload"):
    """SHA-256 digest of the payload text (32 bytes): equal keys mean
    byte-equal payloads, and the digest is what crosses the shuffle instead
    of the text."""
    return F.unhex(F.sha2(F.col(payload), 256))


def first_deliveries(events: DataFrame, keep_payload: bool = False) -> DataFrame:
    """One row per distinct payload: ``event_seq``, ``received_at`` and
    ``topic`` of its earliest delivery (ties: smaller ``event_seq``) and the
    number of deliveries."""
    aggs = [F.min(F.struct("received_at", "event_seq", "topic")).alias("first"),
            F.count(F.lit(1)).alias("deliveries")]
    if keep_payload:
        aggs.append(F.any_value("payload").alias("payload"))
    grouped = events.groupBy(payload_key().alias("payload_key")).agg(*aggs)
    return grouped.select("first.*", "deliveries", *(["payload"] if keep_payload else []))


def parsed(events: DataFrame) -> DataFrame:
    """Valid payloads with their parsed value in ``v``."""
    return (spread(events, "payload").where(is_json_text("payload"))
                  .withColumn("v", F.try_parse_json("payload"))
                  .where(F.col("v").isNotNull()))


def conversations(df: DataFrame, *keep: str) -> DataFrame:
    """One row per element of ``data`` with its 0-based ``position`` in ``conv``."""
    return df.select(*keep, F.posexplode(varray("v", "$.data")).alias("position", "conv"))


def sessions(convs: DataFrame, *keep: str) -> DataFrame:
    """One row per session of every participant, with ``session_position``."""
    parts = convs.select(*keep, "conv", F.explode(varray("conv", "$.participants")).alias("part"))
    return parts.select(*keep, "conv", "part",
                        F.posexplode(varray("part", "$.sessions")).alias("session_position", "sess"))


def dedupe_events(events: DataFrame) -> DataFrame:
    """First delivery of each distinct payload with its delivery count."""
    return first_deliveries(events).select("event_seq", "received_at", "topic", "deliveries")


def session_rows(events: DataFrame) -> DataFrame:
    """One row per participant session of every valid payload, redeliveries included."""
    s = sessions(conversations(parsed(events), "event_seq"), "event_seq")
    return s.select(
        "event_seq",
        vget("conv", "$.conversation_id", "string").alias("conversation_id"),
        vget("part", "$.participant_id", "string").alias("participant_id"),
        vget("part", "$.user_id", "string").alias("user_id"),
        F.col("session_position").cast("int").alias("session_position"),
        vget("sess", "$.ani", "string").alias("ani"),
        vget("sess", "$.session_type", "string").alias("session_type"),
        F.array_size(varray("sess", "$.metrics")).alias("n_metrics"),
    )


def metric_rows(events: DataFrame) -> DataFrame:
    """One row per session metric of each distinct valid payload, typed."""
    firsts = parsed(first_deliveries(events, keep_payload=True))
    s = sessions(conversations(firsts, "event_seq"), "event_seq")
    m = s.select("event_seq", "conv", "part", F.explode(varray("sess", "$.metrics")).alias("m"))
    return m.select(
        "event_seq",
        vget("conv", "$.conversation_id", "string").alias("conversation_id"),
        vget("part", "$.user_id", "string").alias("user_id"),
        vget("m", "$.name", "string").alias("metric_name"),
        vnumber("m", "$.value").alias("value"),
        vget("m", "$.unit", "string").alias("unit"),
        parse_utc_timestamp(vtext("m", "$.emit_date")).alias("emit_date"),
    )


def conversation_durations(events: DataFrame) -> DataFrame:
    """Start, end and duration of each conversation id, taken from its latest delivery."""
    convs = conversations(parsed(events), "event_seq", "received_at")
    rows = convs.select(
        "event_seq", "received_at", "position",
        vget("conv", "$.conversation_id", "string").alias("conversation_id"),
        vtext("conv", "$.conversation_start").alias("start_text"),
        vtext("conv", "$.conversation_end").alias("end_text"),
    ).where(F.col("conversation_id").isNotNull())
    latest = rows.groupBy("conversation_id").agg(
        F.max(F.struct("received_at", "event_seq", "position", "start_text", "end_text")).alias("x"))
    start = parse_utc_timestamp(F.col("x.start_text"))
    end = parse_utc_timestamp(F.col("x.end_text"))
    return latest.select(
        "conversation_id",
        start.alias("conversation_start"),
        end.alias("conversation_end"),
        ((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)).alias("duration_seconds"),
    )


def agent_talk_time(metrics: DataFrame) -> DataFrame:
    """Talk time (sum of ``tTalk`` values) and distinct conversations per agent user."""
    talk = F.when(F.col("metric_name") == "tTalk", F.col("value"))
    return (metrics.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.coalesce(F.sum(talk), F.lit(0.0)).alias("talk_ms"),
                 F.countDistinct("conversation_id").alias("n_conversations")))


def call_quality_daily(events: DataFrame) -> DataFrame:
    """Per UTC day of first delivery: conversations with a numeric quality
    score (MOS), their mean and minimum."""
    firsts = parsed(first_deliveries(events, keep_payload=True))
    convs = conversations(firsts, "received_at")
    scored = convs.select(utc_date("received_at").alias("day"),
                          vnumber("conv", "$.media_stats_min_conversation_mos").alias("mos")) \
        .where(F.col("mos").isNotNull())
    return scored.groupBy("day").agg(F.count(F.lit(1)).alias("n_conversations"),
                                     F.avg("mos").alias("avg_mos"), F.min("mos").alias("min_mos"))


def conference_start_kinds(events: DataFrame) -> DataFrame:
    """Kind of each conversation's ``conference_start``; 'missing' when absent."""
    convs = conversations(parsed(events), "event_seq")
    kind = json_kind(vget("conv", "$.conference_start"))
    return convs.select("event_seq", F.col("position").cast("int").alias("position"),
                        F.coalesce(kind, F.lit("missing")).alias("kind"))


def conference_start_looks(events: DataFrame) -> DataFrame:
    """``conference_start`` text and whether it looks like a timestamp (loose rule)."""
    convs = conversations(parsed(events), "event_seq")
    value = vtext("conv", "$.conference_start")
    return convs.select("event_seq", F.col("position").cast("int").alias("position"),
                        value.alias("value"), is_timestamp_like(value).alias("looks_like"))


def payload_validity(events: DataFrame) -> DataFrame:
    """Whether each payload is exactly one JSON object or array."""
    return events.select("event_seq", is_json_text("payload").alias("is_json"))


def decoded_flows(events: DataFrame) -> DataFrame:
    """Session ``flow`` strings that hold a JSON object, decoded to typed columns."""
    s = sessions(conversations(parsed(events), "event_seq"), "event_seq")
    flow_text = vtext("sess", "$.flow")
    rows = s.select("event_seq", "conv", "part", "session_position", flow_text.alias("flow_text")) \
        .where(F.col("flow_text").rlike(r"^\s*\{") & is_json_text("flow_text"))
    flow = F.try_parse_json("flow_text")
    return rows.where(flow.isNotNull()).select(
        "event_seq",
        vget("conv", "$.conversation_id", "string").alias("conversation_id"),
        vget("part", "$.participant_id", "string").alias("participant_id"),
        F.col("session_position").cast("int").alias("session_position"),
        vtext(flow, "$.flow_id").alias("flow_id"),
        vtext(flow, "$.name").alias("flow_name"),
        F.when(json_kind(vget(flow, "$.version")) == "long",
               vget(flow, "$.version", "bigint")).alias("flow_version"),
    )


def topic_lines(events: DataFrame) -> DataFrame:
    """Payloads read as JSON Lines in permissive mode: conversation count for
    valid objects, the raw text in ``corrupt_record`` otherwise."""
    ok = F.col("payload").rlike(r"^\s*\{") & is_json_text("payload")
    data = varray(F.try_parse_json("payload"), "$.data")
    return events.select(
        "event_seq", "received_at",
        F.when(ok, F.array_size(data)).cast("int").alias("n_conversations"),
        F.when(~ok, F.col("payload")).alias("corrupt_record"),
    )


def duration_quantiles(durations: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per UTC start day: conversation count and approximate 50/90/99th
    percentile durations (each an observed value; rank error below
    1/accuracy of the day's count, so 0.1% by default, ten times inside a
    1% tolerance, with a per-day sketch of about a thousand entries)."""
    d = durations.where(F.col("duration_seconds").isNotNull()) \
        .select(utc_date("conversation_start").alias("day"), "duration_seconds")
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("day").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


# ---------------------------------------------------------------- jobs over a table folder

def dedupe_events_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """First delivery of each distinct payload, with its delivery count."""
    return dedupe_events(_events(spark, root))


def session_rows_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """One row per participant session, redeliveries included."""
    return session_rows(_events(spark, root))


def metric_rows_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per session metric of each distinct payload."""
    return metric_rows(_events(spark, root))


def conversation_durations_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Start, end and duration of each conversation."""
    return conversation_durations(_events(spark, root))


def agent_talk_time_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Talk time and conversation count per agent user."""
    return agent_talk_time(metric_rows(_events(spark, root)))


def call_quality_daily_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Daily count, mean and minimum of conversation quality scores."""
    return call_quality_daily(_events(spark, root))


def conference_start_kinds_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Kind of each conversation's conference start value."""
    return conference_start_kinds(_events(spark, root))


def conference_start_looks_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Conference start texts flagged by the loose timestamp rule."""
    return conference_start_looks(_events(spark, root))


def payload_validity_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Whether each message payload is one JSON object or array."""
    return payload_validity(_events(spark, root))


def decoded_flows_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Session flow strings holding JSON, decoded to columns."""
    return decoded_flows(_events(spark, root))


def topic_lines_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Messages read as JSON Lines: conversation counts or the corrupt text."""
    return topic_lines(_events(spark, root))


def duration_quantiles_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily median, 90th and 99th percentile durations."""
    return duration_quantiles(conversation_durations(_events(spark, root)))


# ---------------------------------------------------------------- DuckDB statements of the results

_VALID = r"(regexp_matches(payload, '^\s*[\[{]') AND json_valid(payload))"

_FIRST_VALID_SQL = f"""
  SELECT event_seq, received_at, payload::JSON AS j FROM (
    SELECT *, row_number() OVER (PARTITION BY payload ORDER BY received_at, event_seq) AS rn
    FROM interaction_events) t
  WHERE rn = 1 AND {_VALID}
"""

_ALL_VALID_SQL = f"SELECT event_seq, received_at, payload::JSON AS j FROM interaction_events WHERE {_VALID}"


def _convs_sql(src: str) -> str:
    return f"""
  SELECT e.event_seq, e.received_at, i AS position, json_extract(e.j, '$.data[' || i || ']') AS conv
  FROM ({src}) e, unnest(range(CASE WHEN json_type(e.j, '$.data') = 'ARRAY'
                                    THEN json_array_length(e.j, '$.data') ELSE 0 END::BIGINT)) AS r(i)
"""


def _sessions_sql(src: str) -> str:
    return f"""
  SELECT c.*, p.part, s AS session_position, json_extract(p.part, '$.sessions[' || s || ']') AS sess
  FROM ({_convs_sql(src)}) c, unnest(json_extract(c.conv, '$.participants[*]')) AS p(part),
       unnest(range(CASE WHEN json_type(p.part, '$.sessions') = 'ARRAY'
                         THEN json_array_length(p.part, '$.sessions') ELSE 0 END::BIGINT)) AS r(s)
"""


def _ts_sql(expr: str) -> str:
    return f"""coalesce(
      CASE WHEN ends_with({expr}, '+00:00') THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S.%f+00:00') END,
      CASE WHEN ends_with({expr}, 'Z') THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%S.%gZ') END)"""


def _text_sql(j: str, path: str) -> str:
    return f"CASE WHEN json_type({j}, '{path}') = 'VARCHAR' THEN json_extract_string({j}, '{path}') END"


def _number_sql(j: str, path: str) -> str:
    return (f"CASE WHEN json_type({j}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN json_extract({j}, '{path}')::DOUBLE END")


DEDUPE_EVENTS_SQL = """
SELECT event_seq, received_at, topic, deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY payload ORDER BY received_at, event_seq) AS rn,
         count(*) OVER (PARTITION BY payload) AS deliveries
  FROM interaction_events) t
WHERE rn = 1
"""

SESSION_ROWS_SQL = f"""
SELECT event_seq, json_extract_string(conv, '$.conversation_id') AS conversation_id,
       json_extract_string(part, '$.participant_id') AS participant_id,
       json_extract_string(part, '$.user_id') AS user_id,
       session_position::INTEGER AS session_position,
       json_extract_string(sess, '$.ani') AS ani,
       json_extract_string(sess, '$.session_type') AS session_type,
       CASE WHEN json_type(sess, '$.metrics') = 'ARRAY' THEN json_array_length(sess, '$.metrics') END::INTEGER AS n_metrics
FROM ({_sessions_sql(_ALL_VALID_SQL)}) s
"""

METRIC_ROWS_SQL = f"""
SELECT event_seq, json_extract_string(conv, '$.conversation_id') AS conversation_id,
       json_extract_string(part, '$.user_id') AS user_id,
       json_extract_string(m, '$.name') AS metric_name,
       {_number_sql('m', '$.value')} AS value,
       json_extract_string(m, '$.unit') AS unit,
       {_ts_sql(_text_sql('m', '$.emit_date'))} AS emit_date
FROM ({_sessions_sql(_FIRST_VALID_SQL)}) s, unnest(json_extract(sess, '$.metrics[*]')) AS u(m)
"""

DURATIONS_SQL = f"""
SELECT conversation_id, st AS conversation_start, en AS conversation_end,
       (epoch_us(en) - epoch_us(st)) / 1e6 AS duration_seconds
FROM (
  SELECT json_extract_string(conv, '$.conversation_id') AS conversation_id,
         {_ts_sql(_text_sql('conv', '$.conversation_start'))} AS st,
         {_ts_sql(_text_sql('conv', '$.conversation_end'))} AS en,
         row_number() OVER (PARTITION BY json_extract_string(conv, '$.conversation_id')
                            ORDER BY received_at DESC, event_seq DESC, position DESC) AS rn
  FROM ({_convs_sql(_ALL_VALID_SQL)}) c
  WHERE json_extract_string(conv, '$.conversation_id') IS NOT NULL) t
WHERE rn = 1
"""

AGENT_TALK_TIME_SQL = f"""
SELECT user_id, coalesce(sum(CASE WHEN metric_name = 'tTalk' THEN value END), 0) AS talk_ms,
       count(DISTINCT conversation_id) AS n_conversations
FROM ({METRIC_ROWS_SQL}) m WHERE user_id IS NOT NULL GROUP BY user_id
"""

CALL_QUALITY_DAILY_SQL = f"""
SELECT (received_at AT TIME ZONE 'UTC')::date AS day, count(*) AS n_conversations,
       avg(mos) AS avg_mos, min(mos) AS min_mos
FROM (SELECT received_at, {_number_sql('conv', '$.media_stats_min_conversation_mos')} AS mos
      FROM ({_convs_sql(_FIRST_VALID_SQL)}) c) t
WHERE mos IS NOT NULL GROUP BY 1
"""

_TS_PREFIX = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}'"

CONFERENCE_START_KINDS_SQL = f"""
SELECT event_seq, position::INTEGER AS position,
  CASE json_type(conv, '$.conference_start')
    WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'BIGINT' THEN 'long' WHEN 'UBIGINT' THEN 'long' WHEN 'DOUBLE' THEN 'double'
    WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'struct'
    WHEN 'VARCHAR' THEN CASE
      WHEN regexp_matches(json_extract_string(conv, '$.conference_start'), {_TS_PREFIX})
       AND try_strptime(replace(substr(json_extract_string(conv, '$.conference_start'), 1, 19), 'T', ' '),
                        '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'timestamp'
      ELSE 'string' END
    ELSE 'missing' END AS kind
FROM ({_convs_sql(_ALL_VALID_SQL)}) c
"""

CONFERENCE_START_LOOKS_SQL = f"""
SELECT event_seq, position::INTEGER AS position, v AS value,
       coalesce(regexp_matches(v, {_TS_PREFIX}), false) AS looks_like
FROM (SELECT event_seq, position, {_text_sql('conv', '$.conference_start')} AS v
      FROM ({_convs_sql(_ALL_VALID_SQL)}) c) t
"""

PAYLOAD_VALIDITY_SQL = f"SELECT event_seq, coalesce({_VALID}, false) AS is_json FROM interaction_events"

DECODED_FLOWS_SQL = f"""
SELECT event_seq, json_extract_string(conv, '$.conversation_id') AS conversation_id,
       json_extract_string(part, '$.participant_id') AS participant_id,
       session_position::INTEGER AS session_position,
       {_text_sql('f', '$.flow_id')} AS flow_id,
       {_text_sql('f', '$.name')} AS flow_name,
       CASE WHEN json_type(f, '$.version') IN ('BIGINT', 'UBIGINT') THEN json_extract(f, '$.version')::BIGINT END AS flow_version
FROM (SELECT *, {_text_sql('sess', '$.flow')}::JSON AS f
      FROM ({_sessions_sql(_ALL_VALID_SQL)}) s
      WHERE regexp_matches({_text_sql('sess', '$.flow')}, '^\\s*[{{]')
        AND json_valid({_text_sql('sess', '$.flow')})) t
"""

TOPIC_LINES_SQL = r"""
SELECT event_seq, received_at,
       CASE WHEN ok AND json_type(payload, '$.data') = 'ARRAY' THEN json_array_length(payload, '$.data') END::INTEGER AS n_conversations,
       CASE WHEN NOT ok THEN payload END AS corrupt_record
FROM (SELECT *, coalesce(regexp_matches(payload, '^\s*[{]') AND json_valid(payload), false) AS ok
      FROM interaction_events) t
"""

FIRST_DELIVERIES_SQL = """
SELECT event_seq, received_at, topic FROM (
  SELECT *, row_number() OVER (PARTITION BY payload ORDER BY received_at, event_seq) AS rn
  FROM interaction_events) t
WHERE rn = 1
"""


def segment_rows(events: DataFrame) -> DataFrame:
    """One row per session segment of every valid payload (redeliveries
    included): positions, UTC start and end, and length in seconds."""
    s = sessions(conversations(parsed(events), "event_seq"), "event_seq")
    seg = s.select("event_seq", "conv", "part", "session_position",
                   F.posexplode(varray("sess", "$.segments")).alias("segment_position", "seg"))
    start = parse_utc_timestamp(vtext("seg", "$.segment_start"))
    end = parse_utc_timestamp(vtext("seg", "$.segment_end"))
    return seg.select(
        "event_seq",
        vget("conv", "$.conversation_id", "string").alias("conversation_id"),
        vget("part", "$.participant_id", "string").alias("participant_id"),
        F.col("session_position").cast("int").alias("session_position"),
        F.col("segment_position").cast("int").alias("segment_position"),
        start.alias("segment_start"), end.alias("segment_end"),
        ((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)).alias("seconds"))


def segment_rows_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """One row per session segment with its UTC start, end and length."""
    return segment_rows(_events(spark, root))


SEGMENT_ROWS_SQL = f"""
SELECT event_seq, json_extract_string(conv, '$.conversation_id') AS conversation_id,
       json_extract_string(part, '$.participant_id') AS participant_id,
       session_position::INTEGER AS session_position, g::INTEGER AS segment_position,
       st AS segment_start, en AS segment_end, (epoch_us(en) - epoch_us(st)) / 1e6 AS seconds
FROM (
  SELECT s.*, g,
         {_ts_sql(_text_sql("json_extract(s.sess, '$.segments[' || g || ']')", '$.segment_start'))} AS st,
         {_ts_sql(_text_sql("json_extract(s.sess, '$.segments[' || g || ']')", '$.segment_end'))} AS en
  FROM ({_sessions_sql(_ALL_VALID_SQL)}) s,
       unnest(range((CASE WHEN json_type(s.sess, '$.segments') = 'ARRAY'
                          THEN json_array_length(s.sess, '$.segments') ELSE 0 END)::BIGINT)) AS r(g)) t
"""
