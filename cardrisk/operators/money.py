"""Decompose amounts into parts that sum exactly, so that a window sum can be the difference of two running totals.

With raw doubles, rounding errors would accumulate, and one very large amount would cost every later window its
precision. Each amount is therefore split into small integers in base 2^24: its millionths, its units below the base,
and its high-order digits.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.numbers import finite, is_finite, is_true, or_zero

BASE = 2.0**24

_MILLION = 1e6
_MAX_DIGIT_INDEX = 42


@dataclass(frozen=True)
class Ledger:
    """Describes the parts needed to represent a table's amounts. Parts that are zero in every row are omitted.

    Attributes:
        rows: The table's row count.
        digits: The positions of the high-order digits, in descending order.
        has_infinite: Whether infinite amounts must be counted.
    """

    rows: int = 0
    digits: Sequence[int] = ()
    has_infinite: bool = False

    @classmethod
    def of(cls, df: DataFrame, amount_col: str) -> "Ledger":
        """Build a ledger from the row count and amount magnitudes, in one pass over `amount_col`."""
        magnitude = F.abs(finite(amount_col))
        exponents_agg = F.collect_set(
            F.when(magnitude >= BASE, F.floor(F.log(BASE, magnitude)))
        )
        n_rows, exponents, n_infinite = df.agg(
            F.count("*"), exponents_agg, F.count_if(~is_finite(amount_col))
        ).first()
        # A double spans at most four base-2^24 digits, and the logarithm may be off by one in either direction.
        digits = {
            digit
            for exponent in exponents
            for digit in range(exponent - 4, exponent + 2)
            if 0 < digit <= _MAX_DIGIT_INDEX
        }
        return cls(n_rows, sorted(digits, reverse=True), n_infinite > 0)

    @property
    def names(self) -> list[str]:
        """The column names of the parts. The first counts non-null amounts."""
        infinity_cols = (
            ["_endless_gains", "_endless_losses"] if self.has_infinite else []
        )
        return [
            "_count",
            "_units",
            "_millionths",
            *(f"_digit{digit}" for digit in self.digits),
            *infinity_cols,
        ]

    def split(self, amount: Column) -> dict[str, Column]:
        """Split an amount into its parts, keyed by column name. All parts are zero for a null amount."""
        value = or_zero(finite(amount))
        remainder = value % BASE if self.digits else value
        units = F.rint(remainder)
        millionths = (remainder - units) * _MILLION
        fits_six_decimals = (
            units * _MILLION + F.rint(millionths)
        ) / _MILLION == remainder
        parts = [
            amount.isNotNull().cast("long"),
            units,
            F.when(fits_six_decimals, F.rint(millionths)).otherwise(millionths),
            *(
                (value - value % BASE**digit) / BASE**digit % BASE
                for digit in self.digits
            ),
            *(
                is_true(amount == infinity).cast("long")
                for infinity in (math.inf, -math.inf)
            ),
        ]
        return dict(zip(self.names, parts))

    def total(self, sum_part: Callable[[str], Column]) -> Column:
        """Reconstruct the total amount, where `sum_part` returns the sum of the named part."""
        terms = [sum_part(f"_digit{digit}") * BASE**digit for digit in self.digits]
        terms.append(
            (sum_part("_units") * _MILLION + sum_part("_millionths")) / _MILLION
        )
        if self.has_infinite:
            infinities = zip(self.names[-2:], (math.inf, -math.inf))
            terms += [
                F.when(sum_part(name) > 0, infinity).otherwise(0.0)
                for name, infinity in infinities
            ]
        return sum(terms[1:], terms[0])
