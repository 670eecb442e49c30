"""Date and time column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_day(issue_date: Column, lead_hours: Column, first_lead: Column) -> Column:
    """Valid day of a forecast file: issue date plus (lead - first_lead) / 24 days.

    The issue hour is not part of the result; leads are whole days after the first lead.
    """
    return F.date_add(issue_date, ((lead_hours - first_lead) / F.lit(24)).cast("int"))


def parse_date_strict(text: Column, fmt: str = "yyyyMMdd") -> Column:
    """Parse text with an exact date pattern; anything else gives NULL (never throws)."""
    return F.to_date(F.try_to_timestamp(text, F.lit(fmt)))


def calendar_parts(day: Column) -> dict[str, Column]:
    """Year, month and day-of-month of a date, as INT columns."""
    return {
        "year": F.year(day).cast("int"),
        "month": F.month(day).cast("int"),
        "day": F.dayofmonth(day).cast("int"),
    }


def epoch_seconds(date_text: Column) -> Column:
    """Seconds from 1970-01-01 to a ``yyyy-MM-dd`` day at midnight, as a double.

    The day is read as a zone-less timestamp, so no session time zone shifts it.
    A text that is not exactly ``yyyy-MM-dd`` gives NULL.
    """
    day = F.to_date(F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd")))
    ok = date_text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(ok, epoch_of_date(day))


def epoch_of_date(day: Column) -> Column:
    """Seconds from 1970-01-01 to a DATE at midnight, as a double (no zone shift)."""
    return (F.unix_date(day).cast("bigint") * F.lit(86400)).cast("double")


def week_of_year_file(file_path: Column) -> dict[str, Column]:
    """Year and week of a weekly raster from its file name.

    The year is the first four characters of the name after the last ``/``;
    the week is the run of digits right after the first ``w`` of the name.
    """
    name = F.substring_index(file_path, "/", -1)
    year = F.substring(name, 1, 4).try_cast("int")
    week = F.regexp_extract(name, r"^[^w]*w(\d+)", 1)
    return {"year": year, "week": F.when(week != "", week.try_cast("int"))}


def week_interval(year: Column, week: Column) -> dict[str, Column]:
    """Week ``w`` covers [Jan 1 + 7(w-1), min(Jan 1 + 7w, Dec 31)) of its year.

    The end is pulled back to December 31, so December 31 itself falls in no week.
    """
    jan1 = F.make_date(year, F.lit(1), F.lit(1))
    dec31 = F.make_date(year, F.lit(12), F.lit(31))
    start = F.date_add(jan1, (week - 1) * 7)
    end = F.least(F.date_add(jan1, week * 7), dec31)
    return {"start_date": start, "end_date": end}
