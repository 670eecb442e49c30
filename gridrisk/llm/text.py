"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def filled(text: Column) -> Column:
    """The text, with NULL as the empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL, empty and blank texts."""
    inner = F.btrim(filled(text), F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE_RUN))


def single_spaced(text: Column) -> Column:
    """The text with every run of white space replaced by one space."""
    return F.regexp_replace(filled(text), SPACE_RUN, " ")
