"""JSON tests on text columns, evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start-anchored loose rule: yyyy-MM-dd, a space or T, then HH:mm:ss.
TIMESTAMP_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_timestamp_like(c: Column | str) -> Column:
    """True when text starts like a date-time; no range check; NULL gives false."""
    return F.coalesce(_col(c).rlike(TIMESTAMP_PREFIX), F.lit(False))


def is_real_timestamp(c: Column | str) -> Column:
    """The loose prefix rule, plus: the first 19 characters are a real date and time."""
    t = _col(c)
    head = F.regexp_replace(t.substr(1, 19), "T", " ")
    return is_timestamp_like(t) & F.try_to_timestamp(head, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()


def is_whole_timestamp(c: Column | str) -> Column:
    """A real date and time, of which the whole text converts to a timestamp without losing a digit."""
    t = _col(c)
    return is_real_timestamp(t) & F.try_to_timestamp(t).isNotNull() & ~t.rlike(r"\.[0-9]{6}0*[1-9]")


def starts_with_object(c: Column | str) -> Column:
    """True when text, after leading white space, opens a JSON object."""
    return F.coalesce(_col(c).rlike(r"^\s*\{"), F.lit(False))


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_value(c: Column | str) -> Column:
    """True when text, white space around allowed, is exactly one JSON value of
    any kind: object, array, string, number, boolean or null.

    The text must be strict JSON: no single quotes or raw line breaks in strings. Keys may repeat. As the parser stops
    after the first value, the text is wrapped in two ways, ``[text,0]`` and ``[0,[text]]``, which give two elements
    only when nothing else stands beside the value.
    """
    t = _col(c)
    alone = F.size(F.from_json(F.concat(F.lit("["), t, F.lit(",0]")), "array<string>", _STRICT)) == 2
    inside = F.size(F.from_json(F.concat(F.lit("[0,["), t, F.lit("]]")), "array<string>", _STRICT)) == 2
    return F.coalesce(alone & inside, F.lit(False))


def is_json_text(c: Column | str) -> Column:
    """True when text, white space around allowed, is exactly one JSON object or array."""
    return F.coalesce(_col(c).rlike(r"^\s*[\[{]"), F.lit(False)) & is_json_value(c)
