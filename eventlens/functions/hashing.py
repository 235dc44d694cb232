"""The hashed-bitmap offset of a user id.

Over the characters c of the id written in decimal, h starts at 0 and
becomes (h * 61 + code point of c) mod 2^bits.  Reducing at every step
keeps the value below 2^bits * 61, so no step overflows a long (ANSI mode
raises on overflow), and for a power-of-two modulus this equals the
64-bit wrap-around hash masked to ``bits`` bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multiplier and default bitmap width of the visitor bitmap.
HASH_MULTIPLIER = 61
DEFAULT_BITS = 29


def bitmap_offset(user_id: Column, bits: int = DEFAULT_BITS,
                  multiplier: int = HASH_MULTIPLIER) -> Column:
    modulus = F.lit(1 << bits).cast("bigint")
    chars = F.split(user_id.cast("string"), "")
    return F.aggregate(
        chars, F.lit(0).cast("bigint"),
        lambda h, c: F.pmod(h * F.lit(multiplier) + F.ascii(c), modulus),
    )
