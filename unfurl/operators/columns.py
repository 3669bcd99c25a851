"""Column-set operators: conforming to a fixed column list, cleaning names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unfurl.functions.text import clean_name


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def conform_columns(df: DataFrame, mapping: list[tuple[str, str, str]],
                    keep_rest: bool = False) -> DataFrame:
    """Give ``df`` a fixed column set from ``(source, target, type)`` triples.

    A present source column is cast and renamed; an absent one becomes a
    NULL of the target type, so later unions and writes see stable types.
    With ``keep_rest`` the unmapped columns follow unchanged.
    """
    present = set(df.columns)
    cols = []
    for source, target, dtype in mapping:
        if source in present:
            cols.append(F.col(_quote(source)).cast(dtype).alias(target))
        else:
            cols.append(F.lit(None).cast(dtype).alias(target))
    if keep_rest:
        used = {s for s, _, _ in mapping}
        cols += [F.col(_quote(c)) for c in df.columns if c not in used]
    return df.select(*cols)


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename top-level columns to plain identifiers; values are untouched."""
    return df.select(*[F.col(_quote(c)).alias(clean_name(c)) for c in df.columns])
