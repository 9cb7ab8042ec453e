"""Race entry outcome definitions and metrics shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entry outcomes: a place, did not start (DNS), did not finish (DNF) or disqualified (DSQ).
PLACES = ("1st", "2nd", "3rd", "4th", "5th", "6th", "7th", "8th")
NOT_COMPLETED = ("DNS", "DNF", "DSQ")
FAILURES = ("DNF", "DSQ")


def _outcome_in(outcomes: tuple[str, ...]) -> Column:
    return F.expr(f"position_result IN ({', '.join(map(repr, outcomes))})").eqNullSafe(
        True
    )


def is_win() -> Column:
    """Return whether the entry took first place."""
    return _outcome_in(PLACES[:1])


def is_failure() -> Column:
    """Return whether the entry ended in DNF or DSQ. DNS does not count as a failure."""
    return _outcome_in(FAILURES)


def is_completed() -> Column:
    """Return whether the entry was completed. Entries with no result count as completed."""
    return ~_outcome_in(NOT_COMPLETED)


def place_number() -> Column:
    """Return the entry's finishing place from 1 to 8, or null if it has none."""
    places = F.lit(list(PLACES))
    return F.nullifzero(F.array_position(places, F.col("position_result"))).cast("int")


def entry_metrics() -> dict[str, Column]:
    """Return the per-entry expression for each season total, keyed by metric name."""
    return {
        "races_entered": F.lit(1),
        "races_completed": F.col("completed_flag"),
        "total_points": F.zeroifnull("points"),
        "wins": is_win().cast("int"),
        "dnf_dsq": is_failure().cast("int"),
    }


def sum_entry_metrics(*names: str) -> list[Column]:
    """Return aggregate expressions that sum the named metrics over a group of entries."""
    metrics = entry_metrics()
    return [F.sum(metrics[name]).alias(name) for name in names]
