"""Column expressions for parsing manually entered numbers and rounding ratios exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tumbleturn.functions.text import as_column, trimmed

# Optional sign, digits with at most one decimal point, and optional exponent.
# A plain cast would also accept "NaN".
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_MAGNITUDE_LIMIT = 2**31

# Times below this use integer milliseconds. Larger doubles barely have that precision anyway.
_MAX_EXACT_SECONDS = 1e12

# Scaling by this power of two is lossless and prevents overflow, even in sums of squared times.
OVERFLOW_SCALE_FACTOR = 2.0**-540


def parsed_number(text: Column | str) -> Column:
    """Parse a cell as a double; return null if it is blank, invalid or outside the 32-bit range."""
    value = trimmed(text)
    number = value.try_cast("double")
    return F.when(
        value.rlike(_NUMBER_PATTERN) & (F.abs(number) < _MAGNITUDE_LIMIT), number
    )


def parsed_integer(text: Column | str) -> Column:
    """Parse a number and truncate toward zero, so ``13``, ``13.0`` and ``13.75`` all give 13."""
    return parsed_number(text).cast("int")


def trimmed_if_number(text: Column) -> Column:
    """Trim whitespace around numeric strings, leaving other values unchanged."""
    is_padded_number = (trimmed(text) != text) & parsed_number(text).isNotNull()
    return F.when(is_padded_number, trimmed(text)).otherwise(text)


def to_milliseconds(seconds: Column | str) -> Column:
    """Convert seconds to integer milliseconds for exact summation; return null if too large."""
    time = as_column(seconds)
    return F.when(F.abs(time) < _MAX_EXACT_SECONDS, F.round(time * 1000).cast("long"))


def split_time_for_sum(seconds: Column | str) -> dict[str, Column]:
    """Split a finite time into two components that sum without overflow, for :func:`mean_time`."""
    millis = to_milliseconds(seconds)
    return {
        "exact_ms": F.zeroifnull(millis).cast("decimal(19, 0)"),
        "huge_shrunk": F.when(
            millis.isNull(), as_column(seconds) * OVERFLOW_SCALE_FACTOR
        ).otherwise(0.0),
    }


def mean_time(count: Column | str, places: int = 2) -> Column:
    """Compute the rounded mean from the summed components of :func:`split_time_for_sum`.

    The sums must keep the column names ``exact_ms`` and ``huge_shrunk``.
    """
    count = as_column(count)
    scaled_sum = F.col("huge_shrunk")
    unscaled_sum = F.col("exact_ms").cast("double") / 1000
    approx = F.round(
        scaled_sum / count / OVERFLOW_SCALE_FACTOR + unscaled_sum / count, places
    )
    return F.when(
        scaled_sum == 0, rounded_ratio("exact_ms", count * 1000, places)
    ).otherwise(approx)


def time_difference(first: Column | str, second: Column | str) -> Column:
    """Return ``first - second`` for two finite times, rounded to two decimal places."""
    exact_diff = rounded_ratio(
        to_milliseconds(first) - to_milliseconds(second), F.lit(1000)
    )
    return F.coalesce(exact_diff, F.round(as_column(first) - as_column(second), 2))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Divide an integer by a non-negative integer, rounding half away from zero.

    Uses integer arithmetic because a double cannot represent ties such as 32.495 exactly.
    Returns null if the denominator is 0.
    """
    num = as_column(numerator)
    denom = F.nullifzero(as_column(denominator).cast("long"))
    scale = 10**places
    bias = F.when(num < 0, -denom).otherwise(denom)
    quotient = F.call_function("div", num, denom)
    fraction = F.call_function(
        "div", (num % denom).cast("long") * (2 * scale) + bias, denom * 2
    )
    return (quotient * scale + fraction) / scale


def percentage(count: Column | str, total: Column | str, places: int = 2) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded as in :func:`rounded_ratio`."""
    return rounded_ratio(as_column(count) * 100, total, places)
