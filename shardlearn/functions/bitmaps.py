"""Operations on 64-bit bitmaps stored as a single bigint."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SHIFT = 6
WORD_SIZE = 1 << WORD_SHIFT


def _shift_left(pattern: str, position: Column) -> Column:
    return F.call_function("shiftleft", F.expr(pattern), position.cast("int"))


def only(position: Column) -> Column:
    """Return a bitmap with only the bit at ``position`` (modulo 64) set."""
    return _shift_left("1L", position)


def bits_below(bitmap: Column, position: Column) -> Column:
    """Keep only the bits below ``position``."""
    return bitmap.bitwiseAND(F.bitwise_not(_shift_left("-1L", position)))


def bits_up_to(bitmap: Column, position: Column) -> Column:
    """Keep only the bits at or below ``position``."""
    return bitmap.bitwiseAND(F.bitwise_not(_shift_left("-2L", position)))


def bits_from(bitmap: Column, position: Column) -> Column:
    """Keep only the bits at or above ``position``."""
    return bitmap.bitwiseAND(_shift_left("-1L", position))


def contains(bitmap: Column, position: Column) -> Column:
    """Check whether the bit at ``position`` is set."""
    return F.getbit(bitmap, position.cast("int")) == 1


def set_bit_positions(bitmap: Column) -> Column:
    """Return the positions of the set bits as an ascending array."""
    positions = F.sequence(F.lit(0), F.lit(WORD_SIZE - 1))
    return F.filter(positions, lambda position: contains(bitmap, position))


def highest_set_bit(bitmap: Column) -> Column:
    """Return the position of the highest set bit of a non-zero bitmap."""
    return F.length(F.bin(bitmap)) - 1


def lowest_set_bit(bitmap: Column) -> Column:
    """Return the position of the lowest set bit of a non-zero bitmap, i.e. its number of trailing zeros."""
    return F.length(F.substring_index(F.bin(bitmap), "1", -1))
