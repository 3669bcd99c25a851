"""String expressions: token splitting, fingerprints and column-name cleaning."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quoted(sep: str) -> str:
    # split() takes a Java regex; \Q...\E makes the separator literal.
    return "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_token(c: Column | str, sep: str, n: int) -> Column:
    """The ``n``-th (0-based) ``sep``-delimited token of ``c``; NULL past the end.

    ``get`` returns NULL for a missing index instead of failing under ANSI
    mode, and ``split`` with limit -1 keeps empty tokens, so ``'npm:'``
    gives library ``''`` and a name with no separator gives NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.get(F.split(col, _quoted(sep), -1), F.lit(n))


def text_after_first(c: Column | str, sep: str) -> Column:
    """Everything after the first ``sep`` of ``c``; NULL when ``sep`` is absent."""
    col = F.col(c) if isinstance(c, str) else c
    pos = F.locate(sep, col)
    return F.when(pos > 0, col.substr(pos + F.lit(len(sep)), F.lit(2 ** 31 - 1)))


def row_fingerprint(*cols: Column | str, sep: str = ":") -> Column:
    """Lower-case hex MD5 of the columns joined by ``sep``, NULLs skipped.

    ``concat_ws`` skips NULLs, so NULL and '' share a fingerprint and
    ``('a:b', 'c')`` equals ``('a', 'b:c')``; callers that need exact
    equality join on the columns with ``eqNullSafe`` instead.
    """
    return F.md5(F.concat_ws(sep, *[F.col(c) if isinstance(c, str) else c for c in cols]))


_UNSAFE = re.compile(r"[ \-.()\[\]]")
_RUNS = re.compile(r"_+")


def clean_name(name: str) -> str:
    """Turn space and ``-.()[]`` into ``_``, collapse runs of ``_``, trim ``_``."""
    return _RUNS.sub("_", _UNSAFE.sub("_", name)).strip("_")
