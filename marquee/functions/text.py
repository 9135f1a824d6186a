"""Column expressions for dump text, money text, labels and URLs.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen next to the scans that feed them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The bulk dumps mark a missing value with the two characters backslash, N.
DUMP_NULL = "\\N"
# Box-office pages mark a missing value with a lone en dash (U+2013).
EN_DASH = "–"

# An optional sign followed by ASCII digits, and nothing else.
INTEGRAL_TEXT = r"^[+-]?[0-9]+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True for NULL and for the dump marker ``\\N``."""
    c = col(c)
    return c.isNull() | (c == F.lit(DUMP_NULL))


def dump_null(c: str | Column) -> Column:
    """The value, with the dump marker ``\\N`` turned into NULL."""
    c = col(c)
    return F.when(c != F.lit(DUMP_NULL), c)


def strict_long(c: str | Column) -> Column:
    """Text to a 64-bit integer only when it is a sign and digits and fits; else NULL."""
    c = col(c)
    return F.when(c.rlike(INTEGRAL_TEXT), c.try_cast("long"))


def digits_to_long(c: str | Column) -> Column:
    """Text to a 64-bit integer only when it is ASCII digits and fits; else NULL."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("long"))


def decimal_text(c: str | Column) -> Column:
    """Text to a double only when it is a plain decimal number; ``NaN`` and ``7.5d`` give NULL."""
    c = col(c)
    return F.when(c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), c.try_cast("double"))


def usd_to_long(c: str | Column) -> Column:
    """Dollar text to whole dollars: drop every ``$``, ``,`` and ``-``, then read digits.

    ``$1,234`` gives 1234; ``N/A``, ``$``, an empty string, a lone en dash or a
    value too large for 64 bits give NULL. The minus sign is removed, not kept.
    """
    digits = F.regexp_replace(col(c), r"[$,\-]", "")
    return F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("long"))


def dash_null(c: str | Column) -> Column:
    """NULL for a lone en dash, the value otherwise."""
    c = col(c)
    return F.when(c != F.lit(EN_DASH), c)


def trim_space(c: str | Column) -> Column:
    """Strip Unicode white space at both ends (``trim`` only strips ASCII blanks)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def normalise_name(c: str | Column) -> Column:
    """Trim, collapse inner white space runs to one blank, lower-case (Unicode mapping)."""
    return F.lower(F.regexp_replace(trim_space(c), r"(?U)\s+", " "))


def last_path_segment(url: str | Column) -> Column:
    """Last non-empty segment of a URL's path (scheme, host, query and fragment removed)."""
    u = col(url)
    no_host = F.regexp_replace(u, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*", "")
    path = F.regexp_replace(no_host, r"[?#].*$", "")
    return F.regexp_extract(path, r"([^/]+)/*$", 1)


def drop_extension(c: str | Column) -> Column:
    """Remove the last ``.extension`` of a file name (a leading dot is not one)."""
    return F.regexp_replace(col(c), r"(?<=.)\.[^.]*$", "")


def url_path_stem(url: str | Column, extensions: int = 1) -> Column:
    """Last path segment without its last ``extensions`` extensions.

    ``https://host/title/tt1/?ref_=x`` gives ``tt1``; ``/a.b.tsv.gz`` gives ``a.b``
    with two extensions.
    """
    out = last_path_segment(url)
    for _ in range(extensions):
        out = drop_extension(out)
    return out


def leading_label(text: str | Column, prefix: str = "All") -> Column:
    """``prefix`` + the leading ASCII letters of the text, or the whole text if it has none."""
    t = col(text)
    letters = F.regexp_extract(t, r"^[A-Za-z]+", 0)
    return F.concat(F.lit(prefix), F.when(letters != "", letters).otherwise(t))


def rating_column(source: str) -> str:
    """Column name of a rating source: ``Rating_`` + the source without spaces."""
    return "Rating_" + source.replace(" ", "")


def form_encode(c: str | Column) -> Column:
    """HTML-form encoding: blank to ``+``; keep ``A-Z a-z 0-9 . - _``; other UTF-8 bytes as ``%XX``.

    ``url_encode`` leaves ``*`` alone, so it is encoded afterwards.
    """
    return F.replace(F.url_encode(col(c)), F.lit("*"), F.lit("%2A"))


def hour_of(ts: str | Column) -> Column:
    """Truncate a timestamp to its hour (session time zone is UTC)."""
    return F.date_trunc("hour", col(ts))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / 86_400_000_000).cast("int"))


def export_date(file_name: str | Column) -> Column:
    """The date in a catalogue export name ``movie_ids_MM_DD_YYYY.json.gz``."""
    part = F.regexp_extract(col(file_name), r"([0-9]{2}_[0-9]{2}_[0-9]{4})", 1)
    return F.try_to_timestamp(part, F.lit("MM_dd_yyyy")).cast("date")


def snapshot_name(day: str | Column) -> Column:
    """Name of the export published the day before ``day``: ``movie_ids_MM_DD_YYYY.json.gz``."""
    return F.concat(F.lit("movie_ids_"), F.date_format(F.date_sub(col(day), 1), "MM_dd_yyyy"),
                    F.lit(".json.gz"))
