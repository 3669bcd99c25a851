"""License expressions: terms joined by AND and OR, with parentheses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One character each: the operators, and terms that are copyleft or free.
_AND, _OR, _COPYLEFT, _FREE = "\x01", "\x02", "\x03", "\x04"
_TERM = f"{_COPYLEFT}{_FREE}"


def is_copyleft(license: Column | str) -> Column:
    """Whether a license leaves no choice but terms of the GPL family; NULL for NULL.

    A term is copyleft when it contains "gpl" in any case. Terms joined by OR are copyleft if all are, terms joined by AND
    (which binds tighter) if one is. Text that isn't such an expression, as one with an open parenthesis, is a single term.

    Every term and operator becomes one character. Then parentheses around single terms and operators between two
    of them are replaced by their value, as often as the text is long, which suffices for any nesting.
    """
    text = F.col(license) if isinstance(license, str) else license

    def word(w: str) -> str:
        return rf"(?i)(?<![^\s()]){w}(?![^\s()])"

    code = F.regexp_replace(F.translate(text, f"{_AND}{_OR}{_TERM}", "    "), word("and"), _AND)
    code = F.regexp_replace(code, word("or"), _OR)
    code = F.regexp_replace(code, rf"(?i)[^(){_AND}{_OR}]*gpl[^(){_AND}{_OR}]*", _COPYLEFT)
    code = F.regexp_replace(code, rf"[^(){_AND}-{_FREE}]*[^(){_AND}-{_FREE}\s][^(){_AND}-{_FREE}]*", _FREE)
    code = F.regexp_replace(code, r"\s+", "")

    def evaluate(c: Column) -> Column:
        alone = rf"(?<!{_AND})%s(?!{_AND})"  # OR waits for the ANDs beside it
        c = F.regexp_replace(c, rf"\(([{_TERM}])\)", "$1")
        c = F.regexp_replace(c, f"{_FREE}{_AND}{_FREE}", _FREE)
        c = F.regexp_replace(c, f"[{_TERM}]{_AND}{_COPYLEFT}|{_COPYLEFT}{_AND}{_FREE}", _COPYLEFT)
        c = F.regexp_replace(c, alone % f"{_COPYLEFT}{_OR}{_COPYLEFT}", _COPYLEFT)
        return F.regexp_replace(c, alone % f"(?:[{_TERM}]{_OR}{_FREE}|{_FREE}{_OR}{_COPYLEFT})", _FREE)

    value = F.aggregate(F.sequence(F.lit(0), F.length(code)), code, lambda c, _: evaluate(c))
    return F.when(value == _COPYLEFT, True).when(value == _FREE, False).otherwise(F.lower(text).contains("gpl"))
