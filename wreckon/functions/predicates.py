"""Filter predicates. Null values never match, so a filter drops those rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with logical AND."""
    return reduce(and_, conditions)


def all_equal(expected: Mapping[str, object]) -> Column:
    """True if every column in `expected` equals its expected value."""
    return all_of(F.col(name) == value for name, value in expected.items())


def all_present(columns: Sequence[str]) -> Column:
    """True if all `columns` are non-null."""
    return all_of(F.col(name).isNotNull() for name in columns)


def any_in(columns: Sequence[str], values: Sequence[object]) -> Column:
    """True if at least one of `columns` is in `values`, even if the others are null."""
    return reduce(or_, (F.col(name).isin(*values) for name in columns))


def other_than(column: str, *values: object) -> Column:
    """True if the column is non-null and not in `values`."""
    return ~F.col(column).isin(*values)


def contains_keyword(column: str, keyword: str) -> Column:
    """True if the column contains `keyword` as a literal substring, ignoring case."""
    return F.upper(column).contains(keyword.upper())
