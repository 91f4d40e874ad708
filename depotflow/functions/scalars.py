"""Scalar expressions, all built from Spark's own functions (no UDFs), so
they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday and week tokens of an encoded visit plan, with their flag names.
VISIT_DAY_TOKENS = (("MON", "MON"), ("TUE", "TUE"), ("WED", "WED"), ("THU", "THU"), ("FRI", "FRI"), ("SAT", "SAT"), ("SUN", "SUN"))
VISIT_WEEK_TOKENS = (("wk1", "wk1"), ("wk2", "wk2"), ("wk3", "wk3"), ("wk4", "wk4"))


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def full_name(first: str | Column, last: str | Column) -> Column:
    """``first || ' ' || last``; NULL when either part is NULL."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def twelve_hour_text(ts: str | Column) -> Column:
    """Timestamp as ``MM/dd/yy hh:mm:ss AM``."""
    return F.date_format(_c(ts), "MM/dd/yy hh:mm:ss a")


def pack_split(qty: str | Column, size: str | Column) -> tuple[Column, Column]:
    """Packs (the quotient ``qty / size``, fractional as the goods-receipt
    fact reports it) and loose pieces (``qty % size``) for pack ``size``.

    Both are 0 when the size is not positive or the quantity is NULL.
    """
    q, s = _c(qty), _c(size)
    ok = s > 0
    packs = F.when(ok, F.coalesce(F.try_divide(q, s), F.lit(0))).otherwise(F.lit(0))
    pieces = F.when(ok, F.coalesce(F.try_mod(q, s), F.lit(0))).otherwise(F.lit(0))
    return packs, pieces


def token_flags(col: str | Column, tokens: Sequence[tuple[str, str]]) -> list[Column]:
    """One 0/1 flag per ``(token, name)``: 1 when the text contains the
    token; 0 for NULL text."""
    c = _c(col)
    return [F.when(F.instr(c, t) > 0, F.lit(1)).otherwise(F.lit(0)).alias(n) for t, n in tokens]


def business_date(ts: Column, zone: str, days_back: int = 0) -> Column:
    """Local calendar date of a UTC instant in ``zone``, minus ``days_back``."""
    return F.date_sub(F.to_date(F.from_utc_timestamp(ts, zone)), days_back)


def route_from_user_code(code: str | Column) -> Column:
    """Route code inside a seller's user code (characters 8 to 11)."""
    return F.substring(_c(code), 8, 4)
