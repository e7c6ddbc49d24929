"""Text helpers: strict number parsing, suffix tests and the visitor offset hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z, not $: the latter also matches before a final line break.
_DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"


def is_decimal_integer(col: Column) -> Column:
    """Optional sign and digits only: no spaces, no decimal point."""
    return col.rlike(_DECIMAL_INTEGER)


def strict_long(col: Column) -> Column:
    """BIGINT of a strictly decimal text, NULL for anything else or on overflow.

    Spark's cast trims spaces, so the pattern check comes first.
    """
    return F.when(is_decimal_integer(col), col.try_cast("bigint"))


def strict_int(col: Column) -> Column:
    """INT of a strictly decimal text, NULL for anything else or on overflow."""
    return F.when(is_decimal_integer(col), col.try_cast("int"))


def ends_with_any(col: Column, suffixes: tuple[str, ...]) -> Column:
    """Case-sensitive test of the end of the text against several suffixes."""
    cond = F.lit(False)
    for suffix in suffixes:
        cond = cond | col.endswith(suffix)
    return cond


def offset_hash(col: Column, bits: int = 29, base: int = 61) -> Column:
    """Polynomial hash of the decimal text of ``col``, reduced mod 2^bits.

    Start at 0; for each character c: h = (h * base + code(c)) mod 2^bits.
    Reducing at every step gives the same value as masking a wrapped 64-bit
    product would for these small operands, and never overflows.
    """
    modulus = 1 << bits
    text = col.cast("string")
    return F.aggregate(
        F.split(text, ""),
        F.lit(0).cast("long"),
        lambda h, c: F.pmod(h * base + F.ascii(c), F.lit(modulus).cast("long")),
    )
