"""Forecast grid archives: file selection, header and body parsing, validation.

An archive holds one text file per element, issue date and lead. A file has a free
title line, a line of header numbers, then the grid body: values south to north and
west to east, separated by white space or commas. Row-per-line and wrapped layouts
differ only in where line breaks fall, so one tokenizer reads both; token ``k`` is the
cell ``iy = k div nlon, ix = k mod nlon``.

Everything here is column expressions over one row per file (``binaryFile`` rows or a
table with the same columns), so files parse in parallel and only cells leave a task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.config import DEFAULT_GRID, HORIZON_DAYS, GridSpec
from gridrisk.functions.temporal import parse_date_strict, valid_day
from gridrisk.session import bounded, collect_bounded, spread

ARCHIVE_ROOT = "/archive/"
# Every layout ends in the issue stamp, the fixed issue hour 08, a dot and a 3-digit lead.
STAMP_SUFFIX = "{yyyyMMdd}08.{LLL}"
_SEP = r"[\s,]+"


def read_archive(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Read every file below ``root`` as one row per file.

    Columns match a binary-file listing: ``path, modification_time, length, content``. Paths
    are relative to ``root`` and start with a slash.
    ``glob`` (for example ``*2023111308.*``) prunes files at listing time.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(root)
    # Listed paths name the file system, the given root may not.
    below = root.split(":", 1)[-1].rstrip("/")
    return df.select(
        F.concat(F.lit("/"), F.substring_index("path", f"{below}/", -1)).alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
    )


def catalog_prefixes(catalog: DataFrame, root: str = ARCHIVE_ROOT) -> DataFrame:
    """Element catalogue with the literal path prefix that precedes each file's stamp.

    A template must end in ``{yyyyMMdd}08.{LLL}``; the part before it, with ``{el}``
    replaced by the element, is a literal prefix, so matching a path to its element is an
    equi-join on that prefix instead of one regular expression per element.
    """
    tpl = F.col("path_template")
    head = F.replace(F.substring_index(tpl, "{yyyyMMdd}", 1), F.lit("{el}"), F.col("element"))
    checked = F.when(
        tpl.endswith(STAMP_SUFFIX) & ~head.contains("{"),
        F.concat(F.lit(root), head),
    ).otherwise(
        F.raise_error(F.concat(F.lit("unsupported path template for element "), F.col("element")))
    )
    return catalog.select(
        "element", "column_name", "family", "first_lead", "wrapped", "train_position",
        checked.alias("prefix"),
    )


def match_files(
    files: DataFrame,
    catalog: DataFrame,
    horizon: int = HORIZON_DAYS,
    root: str = ARCHIVE_ROOT,
) -> DataFrame:
    """Every file, with ``counted`` true when it fits its element's layout exactly.

    A path counts when, below ``root``, it equals the element's template with an 8-digit
    valid calendar date and a 3-digit lead ``first_lead + 24k`` for ``k`` in
    ``0 .. horizon-1``. Matching is case-sensitive. Partial uploads, notes and other
    leads do not count. Counted rows carry element, issue date, lead and valid day.
    """
    pat = "^(.*)([0-9]{8})08\\.([0-9]{3})$"
    keyed = files.withColumns(
        {
            "_prefix": F.regexp_extract("path", pat, 1),
            "_stamp": F.regexp_extract("path", pat, 2),
            "_lead": F.regexp_extract("path", pat, 3),
        }
    )
    cat = bounded(catalog_prefixes(catalog, root), 10_000, "element catalogue")
    joined = keyed.join(cat, (keyed["_stamp"] != "") & (keyed["_prefix"] == cat["prefix"]), "left")
    lead = F.col("_lead").try_cast("int")
    steps = lead - F.col("first_lead")
    issue = parse_date_strict(F.col("_stamp"))
    counted = (
        F.col("prefix").isNotNull()
        & issue.isNotNull()
        & (steps >= 0)
        & (steps % 24 == 0)
        & (steps <= 24 * (horizon - 1))
    )
    out = joined.withColumns(
        {"counted": F.coalesce(counted, F.lit(False)), "issue_date": issue, "lead_hours": lead}
    )
    out = out.withColumn(
        "time", valid_day(F.col("issue_date"), F.col("lead_hours"), F.col("first_lead"))
    )
    return out.drop("_prefix", "_stamp", "_lead", "prefix")


def counted_files(
    files: DataFrame,
    catalog: DataFrame,
    horizon: int = HORIZON_DAYS,
    root: str = ARCHIVE_ROOT,
) -> DataFrame:
    """Only the files that fit their element's layout (see ``match_files``)."""
    return match_files(files, catalog, horizon, root).filter("counted").drop("counted")


def _byte_order(content: Column) -> Column:
    # The UTF-16 byte-order mark, if the file starts with one.
    return F.hex(F.substring(content, 1, 2))


def _text(content: Column) -> Column:
    # ISO-8859-1 maps every byte to one character, so any single-byte or multi-byte title
    # decodes without error; numbers and separators are ASCII. UTF-16 files say so with their
    # first two bytes; half a character at the end of a file cut short is left out.
    size = F.octet_length(content)
    whole = F.substring(content, F.lit(3), size - 2 - size % 2)
    return (F.when(_byte_order(content) == "FFFE", F.decode(whole, "UTF-16LE"))
            .when(_byte_order(content) == "FEFF", F.decode(whole, "UTF-16BE"))
            .otherwise(F.decode(content, "ISO-8859-1")))


def header_lines(content: Column) -> dict[str, Column]:
    """Title bytes (line 1), header text (line 2) and header numbers of a grid file.

    The title of a UTF-16 file is given in UTF-8.
    """
    text = _text(content)
    lines = F.split(text, "\n", 3)
    title_txt = F.regexp_replace(F.element_at(lines, 1), "\r$", "")
    header = F.regexp_replace(F.try_element_at(lines, F.lit(2)), "\r$", "")
    toks = F.split(F.trim(F.regexp_replace(header, r"\s+", " ")), " ")
    values = F.when(
        F.trim(header) == "", F.array().cast("array<double>")
    ).otherwise(F.transform(toks, lambda t: t.try_cast("double")))
    return {
        "title": F.when(_byte_order(content).isin("FFFE", "FEFF"), F.encode(title_txt, "UTF-8"))
                 .otherwise(F.encode(title_txt, "ISO-8859-1")),
        "header": header,
        "header_values": values,
    }


def body_tokens(content: Column) -> Column:
    """Grid body tokens: everything after line 2, split on white space or commas."""
    body = F.try_element_at(F.split(_text(content), "\n", 3), F.lit(3))
    trimmed = F.regexp_replace(F.coalesce(body, F.lit("")), r"^[\s,]+|[\s,]+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, _SEP)
    )


def with_values(counted: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Parse each file's ``content`` once: adds ``n_tokens``, ``values`` and ``problem``.

    ``values`` are the body tokens as doubles. ``problem`` is NULL for a well-formed body
    and otherwise says what is wrong: a body of the wrong size, or a token that is neither
    a number nor ``NaN``.
    """
    parsed = counted.withColumn("values", F.transform(body_tokens(F.col("content")), lambda t: t.try_cast("double")))
    problem = F.when(
        F.size("values") != grid.n_cells,
        F.concat(F.size("values").cast("string"), F.lit(f" body tokens, expected {grid.n_cells}")),
    ).when(F.exists("values", lambda v: v.isNull()), "a token that is no number")
    named = F.concat(F.lit("malformed grid file "), F.col("path"), F.lit(": "), problem)
    return parsed.withColumns({"n_tokens": F.size("values"), "problem": named}).drop("content")


def fail_on_problem(parsed: DataFrame) -> DataFrame:
    """Rows of ``with_values``; a malformed file fails the job, naming it."""
    values = F.when(F.col("problem").isNull(), F.col("values")).otherwise(F.raise_error(F.col("problem")))
    return parsed.withColumn("values", values).drop("problem", "n_tokens")


def explode_cells(parsed: DataFrame, grid: GridSpec = DEFAULT_GRID,
                  rows: tuple[int, int] | None = None) -> DataFrame:
    """One row per grid value: ``iy``, ``ix`` and ``value`` (NULL for NaN).

    ``rows=(iy_lo, iy_hi)`` explodes only those grid rows (a slice of the array), so a
    regional crop never generates the cells it would drop. A row with a ``problem`` gives
    one row with ``iy = ix = -1`` and no value, so that the report needs no second parse.
    """
    lo, hi = (0, grid.nlat - 1) if rows is None else (max(rows[0], 0), min(rows[1], grid.nlat - 1))
    values, offset = F.col("values"), lo * grid.nlon
    if rows is not None:
        values = F.slice("values", offset + 1, max(hi - lo + 1, 0) * grid.nlon)
    sound = F.col("problem").isNull() if "problem" in parsed.columns else F.lit(True)
    if "problem" in parsed.columns:
        values = F.when(sound, values).otherwise(F.array(F.lit(None).cast("double")))
    keep = [c for c in parsed.columns if c != "values"]
    # The outer form: Spark would move the emptiness test of the inner one ahead of file selection.
    out = parsed.select(*keep, F.posexplode_outer(values).alias("_k", "_value"))
    k = F.col("_k") + F.lit(offset)
    return out.withColumns({
        "iy": F.when(sound, (k / grid.nlon).cast("int")).otherwise(-1),
        "ix": F.when(sound, (k % grid.nlon).cast("int")).otherwise(-1),
        "value": F.when(~F.isnan("_value"), F.col("_value")),
    }).drop("_k", "_value")


def file_status(files: DataFrame, catalog: DataFrame, grid: GridSpec = DEFAULT_GRID,
                horizon: int = HORIZON_DAYS, root: str = ARCHIVE_ROOT) -> DataFrame:
    """Validate every archive file: ``ok``, ``unmatched`` (fits no layout) or ``bad_count``.

    ``bad_count`` covers a body of the wrong size and a token that is neither a number
    nor ``NaN``. ``tokens`` is the body token count, NULL for unmatched files.
    """
    m = spread(match_files(files.select("path", "content"), catalog, horizon, root), "path")
    parsed = with_values(m.withColumn("content", F.when(F.col("counted"), F.col("content"))), grid)
    status = (
        F.when(~F.col("counted"), "unmatched")
        .when(F.col("problem").isNotNull(), "bad_count")
        .otherwise("ok")
    )
    return parsed.select("path", status.alias("status"), F.when(F.col("counted"), F.col("n_tokens")).alias("tokens"))


def within_dates(files: DataFrame, catalog: DataFrame, first: dt.date, last: dt.date,
                 root: str = ARCHIVE_ROOT) -> DataFrame:
    """Files whose path can belong to an issue date from ``first`` to ``last``.

    One path range per catalogue element, whatever the number of dates. The ranges reach
    the scan, where file statistics let it skip the contents of other dates; exact
    matching is left to ``match_files``.
    """
    prefixes = collect_bounded(catalog_prefixes(catalog, root).select("prefix").distinct(), 10_000, "element catalogue")
    path = F.col("path")
    ranges = [(path >= f"{r.prefix}{first:%Y%m%d}") & (path < f"{r.prefix}{last + dt.timedelta(days=1):%Y%m%d}")
              for r in sorted(prefixes)]
    return files.filter(reduce(or_, ranges, F.lit(False)))
