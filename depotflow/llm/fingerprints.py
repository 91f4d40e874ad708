"""Order-independent document fingerprints that can be updated in place.

A text is a multiset of pieces of its paragraphs.  Each piece hashes to a wide
vector of bits, and the fingerprint is the sum of these vectors, every lane
modulo 2^31, beside the number of pieces.  So a fingerprint

- doesn't depend on the order of paragraphs,
- changes by one vector when a piece comes or goes: ``add`` and ``remove``
  work on fingerprints alone, without the rest of the text,
- tells how much two texts share: with bits read as -1 and 1, the product of two
  sums estimates the number of pieces in common.

A paragraph is a line.  It is cut after each sentence and after every
``PIECE`` characters, from its start, so that short texts have enough pieces to
compare and an edit leaves the pieces before it, and other lines, as they were.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE = 32
# 64 lanes for each hash of a piece.
HASHES = 2
LANES = 64 * HASHES

# Two lanes of 31 bits travel in one long; a spare bit above each takes the
# carry of one addition.
_LOW_BITS = 0x0000_0001_0000_0001
_LANES = 0x7FFF_FFFF_7FFF_FFFF


def pieces(text: Column) -> Column:
    """The pieces of a text; none for NULL, empty or blank-line-only texts."""
    pattern = rf"[^\n.!?]{{1,{PIECE}}}[.!?]*|[.!?]+"
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time."""
    return F.element_at(F.transform(F.array(value), use), 1)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: ``array<bigint>``, first the number of pieces,
    then the packed lane sums."""

    def lane_sum(hashes: Column, shift: int) -> Column:
        def plus(total: Column, h: Column) -> Column:
            bits = F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(_LOW_BITS))
            return (total + bits).bitwiseAND(F.lit(_LANES))

        return F.aggregate(hashes, F.lit(0).cast("long"), plus)

    def vector(units: Column, seed: int) -> Column:
        hashes = F.transform(units, lambda unit: F.xxhash64(unit, F.lit(seed)))
        return _once(hashes, lambda h: F.array(*[lane_sum(h, shift) for shift in range(32)]))

    def summed(units: Column) -> Column:
        count = F.array(F.size(units).cast("long"))
        return F.concat(count, *[vector(units, seed) for seed in range(HASHES)])

    return _once(pieces(text), summed)


def _lanewise(a: Column, b: Column, sign: int, use) -> Column:
    count = F.element_at(a, 1) + F.lit(sign) * F.element_at(b, 1)
    rest = LANES // 2
    sums = F.zip_with(F.slice(a, 2, rest), F.slice(b, 2, rest), lambda x, y: use(x, y).bitwiseAND(F.lit(_LANES)))
    return F.concat(F.array(count), sums)


def add(a: Column, b: Column) -> Column:
    """The fingerprint of two texts together."""
    return _lanewise(a, b, 1, lambda x, y: x + y)


def remove(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the pieces of ``b``, which it must hold."""
    spare = F.lit(~_LANES & 0x7FFF_FFFF_FFFF_FFFF)  # lent to lanes that fall below 0
    return _lanewise(a, b, -1, lambda x, y: x.bitwiseOR(spare) - y)


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as lower-case hexadecimal text of fixed length."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def balances(fingerprint: Column) -> Column:
    """Per lane, how many more of the pieces have bit 1 than 0 (``array<int>``).
    Exact, as no text has 2^31 pieces."""

    def lane(packed: Column, shift: int, n: Column) -> Column:
        ones = F.shiftrightunsigned(packed, shift).bitwiseAND(F.lit(0x7FFF_FFFF))
        return (2 * ones - n).cast("int")

    return F.flatten(
        F.transform(
            F.slice(fingerprint, 2, LANES // 2),
            lambda packed: F.array(*[lane(packed, s, F.element_at(fingerprint, 1)) for s in (0, 32)]),
        )
    )


def likeness(a: Column, b: Column) -> Column:
    """How much of two texts is shared, from their ``balances``: 0 (nothing) to 1.

    The estimate's standard error is about ``1 / sqrt(LANES)`` for unlike texts
    and vanishes for like ones.  Two texts without pieces are alike.
    """

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(
            F.zip_with(x, y, lambda p, q: p.cast("double") * q), F.lit(0.0), lambda total, v: total + v
        )

    whole = product(a, a) + product(b, b)
    shared = 2 * product(a, b) / F.when(whole > 0, whole)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(shared, F.lit(1.0))))
