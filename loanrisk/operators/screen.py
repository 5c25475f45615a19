"""A bit map of keys, so that only rows which may have one of them are exchanged.

The map has a fixed number of bits and is broadcast, whatever the number of keys. It lets every
row with a marked key pass and some others too, so an exact step has to follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words of the map.
WORDS = 1 << 20


def _place(hashed: Column) -> tuple[Column, Column]:
    """Word and bit of a hashed key."""
    place = F.pmod(hashed, F.lit(64 * WORDS))
    return F.shiftright(place, 6), place.bitwiseAND(63).cast("int")


def marked(hashes: DataFrame) -> DataFrame:
    """The map of all hashes in the only column of `hashes`."""
    word, bit = _place(F.col(hashes.columns[0]))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    return hashes.select(word.alias("_word"), mask.alias("_mask")).groupBy("_word").agg(F.bit_or("_mask").alias("_bits"))


def passing(df: DataFrame, hashed: Column, marks: DataFrame, others: bool = False) -> DataFrame:
    """Rows of `df` whose hashed key may be marked, or with `others` all the other rows."""
    word, bit = _place(hashed)
    found = (word == F.col("_word")) & (F.getbit("_bits", bit) == 1)
    return df.join(F.broadcast(marks), found, "left_anti" if others else "left_semi")
