"""Mean and standard deviation of trading volumes, derived from exact sums.

Sums can be updated incrementally, so a sliding or shrinking baseline costs O(1) per bar. They also allow an exact
comparison when a volume is right at the threshold. If the sum of the volumes fits in 64 bits, the sum of their
squares fits in a decimal. Products of those sums can overflow above roughly 10**16 shares a day, in which case the
calculation falls back to doubles.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, sqrt, try_divide, try_multiply, when

from closebell.functions.exact import round_with_tolerance, rounded_quotient
from closebell.settings import VOLUME_Z_SCORE_THRESHOLD

WIDE_DECIMAL = "decimal(38,0)"

# Comparisons use doubles, switching to exact arithmetic when both sides are within this relative tolerance.
_COMPARISON_TOLERANCE = 1e-12


def exact_square(number: Column) -> Column:
    """Return the exact square of an integer; null if it exceeds 38 digits, which cannot happen for 64-bit inputs."""
    return try_multiply(number.cast(WIDE_DECIMAL), number.cast(WIDE_DECIMAL))


class Moments(NamedTuple):
    """Count, sum and sum of squares of a set of volumes."""

    size: Column
    total: Column
    squares: Column

    @classmethod
    def of(cls, volume: Column) -> Self:
        """Build the aggregate expressions over the non-null values of ``volume``."""
        return cls(count(volume), F.sum(volume), F.sum(exact_square(volume)))

    @classmethod
    def unpack(cls, struct: Column) -> Self:
        """Read the moments from a struct built by :meth:`pack`."""
        return cls(*(struct[name] for name in cls._fields))

    def pack(self) -> Column:
        """Combine the three aggregates into one struct column."""
        return F.struct(*(value.alias(name) for name, value in self._asdict().items()))

    def without(self, volume: Column) -> "Moments":
        """Return the moments with one volume removed."""
        return Moments(
            self.size - 1, self.total - volume, self.squares - exact_square(volume)
        )

    def baseline(self) -> Column:
        """Return a struct of baseline statistics. The sample ``deviation`` is null for fewer than two volumes."""
        scatter = try_multiply(self.squares, self.size) - exact_square(self.total)
        approx_scatter = (
            self.squares.cast("double") * self.size - self.total.cast("double") ** 2
        )
        variance = try_divide(
            coalesce(scatter.cast("double"), approx_scatter),
            self.size * (self.size - 1),
        )
        return F.struct(
            self.size.alias("size"),
            self.total.alias("total"),
            scatter.alias("scatter"),
            try_divide(self.total, self.size).alias("mean"),
            sqrt(variance).alias("deviation"),
        )


def is_spike(
    volume: Column, baseline: Column, z_threshold: float = VOLUME_Z_SCORE_THRESHOLD
) -> Column:
    """Return whether a volume's z-score is strictly above ``z_threshold``; null if the standard deviation is null.

    If the standard deviation is zero, any volume above the mean is a spike.
    """
    upper_bound = baseline["mean"] + baseline["deviation"] * z_threshold
    size = baseline["size"]
    excess = volume.cast(WIDE_DECIMAL) * size - baseline["total"]
    is_outlier = try_multiply(exact_square(excess), size - 1) > try_multiply(
        baseline["scatter"], size * z_threshold**2
    )
    exact_result = when(
        F.abs(volume - upper_bound) <= F.abs(upper_bound) * _COMPARISON_TOLERANCE,
        (excess > 0) & is_outlier,
    )
    return coalesce(exact_result, volume > upper_bound)


def z_score(volume: Column, baseline: Column) -> Column:
    """Return a volume's z-score, to two decimal places; null if the standard deviation is zero."""
    excess = (volume.cast(WIDE_DECIMAL) * baseline["size"] - baseline["total"]).cast(
        "double"
    )
    return round_with_tolerance(
        try_divide(excess, baseline["deviation"] * baseline["size"])
    )


def integer_mean(baseline: Column) -> Column:
    """Return the mean volume rounded to the nearest integer."""
    return rounded_quotient(baseline["total"], baseline["size"])
