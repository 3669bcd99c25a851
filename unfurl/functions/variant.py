"""Expressions over VARIANT values parsed from JSON text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from unfurl.functions.json import is_real_timestamp

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vget(v: Column | str, path: str, target: str = "variant") -> Column:
    """``try_variant_get``: NULL when the path is absent or the value does not convert."""
    return F.try_variant_get(_col(v), path, target)


def varray(v: Column | str, path: str = "$") -> Column:
    """The array at ``path`` as ``array<variant>``; NULL when absent or not an array."""
    return vget(v, path, "array<variant>")


def vtext(v: Column | str, path: str = "$") -> Column:
    """The value at ``path`` when it is a JSON string; NULL otherwise."""
    x = vget(v, path)
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))


def vnumber(v: Column | str, path: str = "$") -> Column:
    """The value at ``path`` as double when it is a JSON number literal; NULL otherwise."""
    x = vget(v, path)
    return F.when(json_kind(x).isin("long", "double"), F.try_variant_get(x, "$", "double"))


def json_kind(v: Column | str, is_timestamp: Callable[[Column], Column] = is_real_timestamp) -> Column:
    """Kind of a JSON value: null, boolean, long (integer literal), double
    (fraction or exponent), timestamp (text that ``is_timestamp`` accepts, by
    default any that starts with a real date and time), string, array or
    struct. NULL when the value is absent."""
    x = _col(v)
    s = F.schema_of_variant(x)
    text = F.try_variant_get(x, "$", "string")
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(s == "VOID", "null")
            .when(s == "BOOLEAN", "boolean")
            .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "long")
            .when(s.isin("DOUBLE", "FLOAT") | s.startswith("DECIMAL"), "double")
            .when(s == "STRING", F.when(is_timestamp(text), "timestamp").otherwise("string"))
            .when(s.startswith("ARRAY"), "array")
            .when(s.startswith("OBJECT"), "struct")
            .otherwise("string"))
