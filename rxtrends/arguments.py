"""Argument validation that jobs run before writing any output."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame


class InvalidArgument(ValueError):
    """Raised when a job receives an invalid argument or input."""


def check_choice(name: str, value: str, choices: Collection[str]) -> None:
    if value not in choices:
        raise InvalidArgument(
            f"{name} must be one of {', '.join(choices)}, not {value!r}"
        )


def check_positive_int(name: str, value: int) -> None:
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise InvalidArgument(f"{name} must be a positive integer, not {value!r}")


def check_year_range(first_year: int, last_year: int) -> None:
    check_positive_int("the first year", first_year)
    check_positive_int("the last year", last_year)
    if first_year > last_year:
        raise InvalidArgument(
            f"the years {first_year} to {last_year} are an empty range"
        )


def check_between(name: str, value: float, low: float, high: float) -> None:
    if not low <= value <= high:
        raise InvalidArgument(
            f"{name} must lie between {low} and {high}, not {value!r}"
        )


def check_correlation(name: str, value: float) -> None:
    check_between(name, value, -1, 1)


def check_columns(name: str, df: DataFrame, columns: Iterable[str]) -> None:
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise InvalidArgument(f"{name} lacks the columns {', '.join(missing)}")
