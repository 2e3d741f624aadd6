"""The 32-bit JVM string hash as a native Column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventloom.functions.numbers import col_of

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def utf16_units(s) -> Column:
    """The UTF-16 code units of a string, as an array of longs."""
    h = F.hex(F.encode(col_of(s), "UTF-16BE"))
    count = F.length(h) / 4
    idx = F.sequence(F.lit(0), (count - 1).cast("int"))
    units = F.transform(idx, lambda i: F.conv(F.substr(h, i * 4 + 1, F.lit(4)), 16, 10).cast("bigint"))
    return F.when(count > 0, units).otherwise(F.array().cast("array<bigint>"))


def _signed32(unsigned: Column) -> Column:
    return F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)


def jvm_string_hash_unsigned(s) -> Column:
    """``h = 31 * h + unit`` over the UTF-16 units, modulo 2^32 (as a non-negative long)."""
    return F.aggregate(utf16_units(s), F.lit(0).cast("bigint"),
                       lambda acc, u: F.pmod(acc * 31 + u, F.lit(_TWO_32)))


def jvm_string_hash(s) -> Column:
    """The JVM ``String.hashCode`` of a string, as a signed 32-bit int."""
    return _signed32(jvm_string_hash_unsigned(s)).cast("int")


def scaled_hash(s, factor: int = 23, offset: int = 10000) -> Column:
    """``hashCode * factor - offset`` with 32-bit wrap-around at every step."""
    h = jvm_string_hash_unsigned(s)
    wrapped = F.pmod(h * F.lit(factor % _TWO_32) - F.lit(offset), F.lit(_TWO_32))
    return _signed32(wrapped).cast("int")
