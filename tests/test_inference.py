import collections
import datetime
import json
import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from unfurl.functions.json import is_whole_timestamp

TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}")


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "long"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        if TS.match(v):
            try:
                datetime.datetime.strptime(v[:19].replace("T", " "), "%Y-%m-%d %H:%M:%S")
                return "timestamp"
            except ValueError:
                pass
        return "string"
    return "array" if isinstance(v, list) else "struct"


def brute_profile(texts):
    """Brute-force walk of the parsed documents in plain Python."""
    counts = collections.Counter()

    def walk(v, path):
        counts[(path, _kind(v))] += 1
        if isinstance(v, dict):
            for k, x in v.items():
                walk(x, (path + "." if path else "") + k)
        elif isinstance(v, list):
            for x in v:
                walk(x, path + "[]")

    for t in texts:
        try:
            v = json.loads(t)
        except ValueError:
            continue
        walk(v, "")
    return dict(counts)


def test_json_lines_reader_keeps_bad_lines(spark, tmp_path):
    # made-up lines for the test; the second is deliberately truncated
    from pyspark.sql.types import LongType, StructField, StructType
    from unfurl.sources.landing import read_json_lines
    path = tmp_path / "lines.json"
    path.write_text('{"a": 1}\n{"a": \n{"a": 3}\n')
    rows = read_json_lines(spark, str(path), StructType([StructField("a", LongType())])).collect()
    got = sorted(((r.a, r._corrupt_record) for r in rows), key=repr)
    assert got == sorted([(1, None), (3, None), (None, '{"a": ')], key=repr)


def test_read_files_with_sampled_schema(spark, tmp_path):
    from unfurl.sources.inferred import read_json_inferred
    lines = ['{"id": %d, "at": "2025-01-0%dT03:04:05Z", "tags": ["a"], "m": {"x": %d}}' % (i, 1 + i % 9, i)
             for i in range(200)]
    lines.append("not json")
    (tmp_path / "part.json").write_text("\n".join(lines) + "\n")
    df = read_json_inferred(spark, str(tmp_path), fraction=0.5)
    assert df.schema["id"].dataType.simpleString() == "bigint"
    assert df.schema["at"].dataType.simpleString() == "timestamp"
    assert df.schema["m"].dataType.simpleString() == "struct<x:bigint>"
    rows = df.collect()
    assert len(rows) == 201
    assert sum(1 for r in rows if r._corrupt_record is not None) == 1
    assert sorted(r.id for r in rows if r.id is not None) == list(range(200))


def test_read_multi_line_files(spark, tmp_path):
    from unfurl.sources.inferred import read_json_inferred
    for i in range(3):
        (tmp_path / f"d{i}.json").write_text('{\n  "name": "r%d",\n  "packages": [{"name": "npm:x"}]\n}\n' % i)
    df = read_json_inferred(spark, str(tmp_path), fraction=1.0, multi_line=True)
    assert sorted(r.name for r in df.collect()) == ["r0", "r1", "r2"]
    assert df.schema["packages"].dataType.simpleString() == "array<struct<name:string>>"


def _merge_by_hand(profile, rule):
    """Both merge rules applied in plain Python to a ``{(path, kind): n}`` profile."""
    kinds = {}
    for (path, kind) in profile:
        kinds.setdefault(path, set()).add(kind)
    name = {"null": "string", "long": "bigint"}
    out = {}
    for path, ks in kinds.items():
        if rule == "strict":
            out[path] = name.get(next(iter(ks)), next(iter(ks))) if len(ks) == 1 else "string"
            continue
        k = ks - {"null"}
        if not k:
            t = "string"
        elif k == {"array"}:
            t = "array" if any(p == path + "[]" for p in kinds) else "array<string>"
        elif len(k) == 1:
            t = name.get(next(iter(k)), next(iter(k)))
        elif k <= {"long", "double"}:
            t = "double"
        else:
            t = "string"
        out[path] = t
    if rule == "widen":
        collapsed = [p for p, ks in kinds.items() if out[p] == "string" and ks & {"struct", "array"}]
        for p in list(out):
            if any(p != c and (p.startswith(c + ".") or p.startswith(c + "[]") or (c == "" and p)) for c in collapsed):
                del out[p]
    return out


def test_texts_typed_as_timestamps_all_convert(spark):
    texts = ["2025-01-02 03:04:05", "2025-01-02T03:04:05Z", "2025-01-02 03:04:05.123456+00:00", "2025-01-02 03:04:05 ", "2025-01-02 03:04:05+01",
             "2025-01-02 03:04:05 Europe/Paris", "2025-01-02 03:04:05.1234567", "2025-01-02 03:04:05,5", "2025-01-02 03:04:05 PM"]
    df = spark.createDataFrame([(json.dumps({"at": t}),) for t in texts], "t string")
    rows = df.select(is_whole_timestamp(F.get_json_object("t", "$.at")).alias("whole"),
                     F.from_json("t", "at timestamp").at.isNotNull().alias("reads")).collect()
    assert [r.whole for r in rows[:3]] == [True] * 3 and [r.whole for r in rows[6:]] == [False] * 3
    assert all(r.reads for r in rows if r.whole)


def _as_texts(value, draw, root=True):
    """The same JSON value, with some of the objects and arrays below the root as strings of their JSON."""
    if isinstance(value, dict):
        value = {k: _as_texts(v, draw, False) for k, v in value.items()}
    elif isinstance(value, list):
        value = [_as_texts(v, draw, False) for v in value]
    else:
        return value
    return value if root or draw.random() < 0.5 else draw.choice(["", " \n"]) + json.dumps(value) + " "
