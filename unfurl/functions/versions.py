"""Version numbers as values that compare in their own order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def version_key(version: Column | str) -> Column:
    """A key that sorts versions such as 1.10 and 1.9 by their numbers; NULL for anything but digits joined by single dots.

    Each number counts as a whole, however long it is, and a missing one as 0. A number is compared by its length without
    leading zeros, then by its digits; zeros at the end are left off, so 1.0 and 1.0.0 have one key.
    """
    v = F.col(version) if isinstance(version, str) else version
    numbers = F.transform(F.split(F.regexp_replace(v, r"(\.0+)+\z", ""), r"\."), lambda n: F.regexp_replace(n, "^0+", ""))
    return F.when(v.rlike(r"\A[0-9]+(\.[0-9]+)*\z"),
                  F.transform(numbers, lambda n: F.struct(F.length(n).alias("length"), n.alias("digits"))))
