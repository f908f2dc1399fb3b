"""Shared filters and name formatting for the persons table."""

from pyspark.sql import Column, DataFrame

from tallyhouse.functions.text import format_template, equals_normalized
from tallyhouse.sources.tables import Tables
from tallyhouse.university.tables import PERSONS, STUDENT, WOMAN

NAME_COLUMNS = ("first_name", "surname1", "surname2")
NAME_SORT_COLUMNS = ("surname1", "surname2", "first_name")


def students(db: Tables) -> DataFrame:
    """Return people whose ``kind`` is student, whether or not they are enrolled."""
    return db.read(PERSONS).filter(equals_normalized("kind", STUDENT))


def teachers(db: Tables) -> DataFrame:
    """Return faculty members, regardless of their ``kind``."""
    return db.read(PERSONS).filter("on_faculty")


def is_woman() -> Column:
    """Return a predicate matching people recorded as women."""
    return equals_normalized("sex", WOMAN)


def full_name() -> Column:
    """Concatenate the first name and both surnames. The result is null if any part is null."""
    return format_template("{} {} {}", *NAME_COLUMNS).alias("full_name")
