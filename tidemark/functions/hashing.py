"""The 32-bit polynomial string hash over UTF-16 code units, computed in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK32 = 0xFFFFFFFF


def string_hash31(text: str | Column) -> Column:
    """``h = 31*h + c`` over the UTF-16 code units of ``text``, wrapped to 32 bits.

    The result is the unsigned 32-bit pattern as a bigint; clear the sign bit
    with ``& 0x7FFFFFFF`` to get the non-negative hash.  The text is walked
    one code point at a time; a code point above U+FFFF counts as its two
    surrogate units, high then low.  Null text gives null.
    """
    t = F.col(text) if isinstance(text, str) else text

    def step(h: Column, ch: Column) -> Column:
        cp = F.ascii(ch).cast("bigint")
        bmp = (h * 31 + cp).bitwiseAND(F.lit(_MASK32))
        high = F.lit(0xD800) + F.shiftright(cp - 0x10000, 10)
        low = F.lit(0xDC00) + (cp - 0x10000).bitwiseAND(F.lit(0x3FF))
        pair = ((h * 31 + high).bitwiseAND(F.lit(_MASK32)) * 31 + low).bitwiseAND(F.lit(_MASK32))
        return F.when(cp < 0x10000, bmp).otherwise(pair)

    return (F.when(t.isNull(), F.lit(None).cast("bigint"))
            .when(t == "", F.lit(0).cast("bigint"))
            .otherwise(F.aggregate(F.split(t, "", -1), F.lit(0).cast("bigint"), step)))
