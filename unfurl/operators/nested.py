"""Flattening of nested columns: structs to columns, arrays and maps to rows.

All of it is derived from ``df.schema`` on the driver and becomes a chain of
projections and generators: no job runs and no shuffle is planned, so a
flattened scan streams row by row and keeps the input's partitioning.

Rules:

- A struct is replaced in place by its fields, named parent, separator,
  child, to any depth; a NULL struct gives NULL fields; a struct without
  fields disappears.
- An array is outer-exploded in place: a NULL or empty array gives one row
  with NULL. Arrays of arrays are exploded until the elements are not
  arrays. Sibling arrays cross: lengths 2 and 3 give 6 rows, so sums over
  flattened rows count parent values more than once.
- A map gives one row per entry as ``key=value`` text under the map's name,
  which moves to the last column; a NULL value gives just the key; a NULL
  or empty map gives ``''``. Struct and map values are written as JSON text.
- ``flatten`` repeats structs, arrays, maps until nothing is nested or
  ``max_depth`` passes are spent, then cleans names.
- New names never collide: a repeated name (ignoring case) gets ``_2``,
  ``_3`` ... appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from unfurl.functions.text import clean_name


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _unique(names: list[str]) -> list[str]:
    """Append _2, _3 ... to names that repeat, ignoring case."""
    seen: set[str] = set()
    out = []
    for n in names:
        cand, k = n, 1
        while cand.lower() in seen:
            k += 1
            cand = f"{n}_{k}"
        seen.add(cand.lower())
        out.append(cand)
    return out


def _temp(df: DataFrame, base: str) -> str:
    taken = {c.lower() for c in df.columns}
    i = 0
    while f"__{base}_{i}".lower() in taken:
        i += 1
    return f"__{base}_{i}"


def is_nested(dt: DataType) -> bool:
    """True for struct, array and map types."""
    return isinstance(dt, (StructType, ArrayType, MapType))


def has_nested(df: DataFrame, exclude: tuple[str, ...] = ()) -> bool:
    """True when any column outside ``exclude`` is nested."""
    return any(is_nested(f.dataType) for f in df.schema.fields if f.name not in exclude)


def _struct_leaves(col: Column, name: str, dt: DataType, sep: str) -> list[tuple[Column, str]]:
    if isinstance(dt, StructType):
        out = []
        for f in dt.fields:
            out += _struct_leaves(col.getField(f.name), f"{name}{sep}{f.name}", f.dataType, sep)
        return out
    return [(col, name)]


def flatten_structs(df: DataFrame, separator: str = "_", exclude: tuple[str, ...] = ()) -> DataFrame:
    """Replace every top-level struct, to any depth, by its leaf fields; one ``select``."""
    pairs: list[tuple[Column, str]] = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StructType) and f.name not in exclude:
            pairs += _struct_leaves(F.col(_q(f.name)), f.name, f.dataType, separator)
        else:
            pairs.append((F.col(_q(f.name)), f.name))
    names = _unique([n for _, n in pairs])
    return df.select(*[c.alias(n) for (c, _), n in zip(pairs, names)])


def _explode_in_place(df: DataFrame, name: str, keep_positions: bool) -> DataFrame:
    tmp = _temp(df, "elem")
    cols = df.columns
    if keep_positions:
        pos = _temp(df, "pos")
        gen = df.select(*[F.col(_q(c)) for c in cols], F.posexplode_outer(F.col(_q(name))).alias(pos, tmp))
        pos_name = _unique(cols + [f"{name}_pos"])[-1]
        out = []
        for c in cols:
            if c == name:
                out += [F.col(pos).alias(pos_name), F.col(tmp).alias(name)]
            else:
                out.append(F.col(_q(c)))
        return gen.select(*out)
    gen = df.select(*[F.col(_q(c)) for c in cols], F.explode_outer(F.col(_q(name))).alias(tmp))
    return gen.select(*[F.col(tmp).alias(c) if c == name else F.col(_q(c)) for c in cols])


def explode_arrays(df: DataFrame, exclude: tuple[str, ...] = (), keep_positions: bool = False) -> DataFrame:
    """Outer-explode every top-level array column in place, arrays of arrays
    until their elements are not arrays; sibling arrays cross."""
    out = df
    while True:
        arrays = [f.name for f in out.schema.fields
                  if isinstance(f.dataType, ArrayType) and f.name not in exclude]
        if not arrays:
            return out
        for name in arrays:
            out = _explode_in_place(out, name, keep_positions)


def _as_text(c: Column, dt: DataType) -> Column:
    if isinstance(dt, StringType):
        return c
    if isinstance(dt, (StructType, MapType)):
        return F.to_json(c)
    if isinstance(dt, ArrayType) and not is_nested(dt.elementType):
        return c.cast("array<string>")
    if isinstance(dt, ArrayType):
        return F.to_json(c)
    return c.cast("string")


def explode_maps(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """One row per map entry as ``key=value`` text under the map's name, moved last."""
    out = df
    for f in df.schema.fields:
        if not isinstance(f.dataType, MapType) or f.name in exclude:
            continue
        k, v = _temp(out, "key"), _temp(out, "value")
        cols = out.columns
        gen = out.select(*[F.col(_q(c)) for c in cols], F.explode_outer(F.col(_q(f.name))).alias(k, v))
        text = F.concat_ws("=", _as_text(F.col(k), f.dataType.keyType),
                           _as_text(F.col(v), f.dataType.valueType))
        out = gen.select(*[F.col(_q(c)) for c in cols if c != f.name], text.alias(f.name))
    return out


def clean_names(df: DataFrame) -> DataFrame:
    """Plain identifiers for every top-level column, made unique ignoring case."""
    names = _unique([clean_name(c) for c in df.columns])
    return df.select(*[F.col(_q(c)).alias(n) for c, n in zip(df.columns, names)])


def flatten(df: DataFrame, separator: str = "_", max_depth: int | None = None, exclude: tuple[str, ...] = (),
            keep_positions: bool = False, clean: bool = True) -> DataFrame:
    """Flatten every nested column: structs, then arrays, then maps, repeated
    until nothing nested is left or, if given, ``max_depth`` passes are spent.

    A pass expands any chain of structs at once, so ``max_depth`` counts
    passes, not levels. Columns named in ``exclude`` stay as they are.
    """
    if not isinstance(df, DataFrame):
        raise ValueError("flatten expects a DataFrame")
    out = df
    passes = 0
    while has_nested(out, exclude) and (max_depth is None or passes < max_depth):
        passes += 1
        out = flatten_structs(out, separator, exclude)
        out = explode_arrays(out, exclude, keep_positions)
        out = explode_maps(out, exclude)
    return clean_names(out) if clean else out
