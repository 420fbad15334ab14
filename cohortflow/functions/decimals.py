"""Fixed-point formatting of doubles that exactly matches C's ``%f``.

``format_string`` rounds half up, and ``format_number`` pads with zeros after the seventeenth
digit. The latter is exact for moderate magnitudes; larger values are split into parts first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_repeat,
    call_function,
    concat,
    floor,
    get,
    lit,
    log2,
    lpad,
    ltrim,
    sequence,
    substring,
    transform,
    when,
)

_LIMB_DIGITS = 18
_LIMB = 10**_LIMB_DIGITS
_MAX_DOUBLE_LIMBS = 18


def format_six_decimals(value: Column) -> Column:
    """Format a finite double to six decimal places, rounding half to even, with no exponent."""
    magnitude = F.abs(value)
    sign = when(value < 0, "-").otherwise("")
    integer_part = floor(magnitude)
    fraction = substring(_format_number(magnitude - integer_part), 2, 7)
    return (
        when(magnitude < 1e8, _format_number(value))
        .when(magnitude < 1e18, concat(sign, integer_part.cast("string"), fraction))
        .otherwise(concat(sign, _format_large_integer(magnitude), lit(".000000")))
    )


def _format_number(value: Column) -> Column:
    return call_function("format_number", value, lit("0.000000"))


def _format_large_integer(magnitude: Column) -> Column:
    """Return the exact decimal digits of a large integer-valued double.

    Divides by a power of two to fit a long, then multiplies back using base-10^18 limbs.
    """
    exponent = (floor(log2(magnitude)) - 56).cast("int")
    scaled = (magnitude / F.pow(lit(2.0), exponent)).cast("long")
    zeros = array_repeat(lit(0).cast("long"), _MAX_DOUBLE_LIMBS - 1)

    def double_limbs(limbs: Column, _: Column) -> Column:
        def double_with_carry(limb: Column, position: Column) -> Column:
            carry = when(get(limbs, position + 1) >= _LIMB // 2, 1).otherwise(0)
            return limb * 2 % _LIMB + carry

        return transform(limbs, double_with_carry)

    limbs = aggregate(
        sequence(lit(1), exponent), array_append(zeros, scaled), double_limbs
    )
    padded = transform(limbs, lambda limb: lpad(limb.cast("string"), _LIMB_DIGITS, "0"))
    return ltrim(array_join(padded, ""), lit("0"))
