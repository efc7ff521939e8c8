"""Batch stamps and dates read from raw file paths, and landing-time stamps.

A raw file is named by the time its batch was made, ``yyyy-MM-dd-HHmmss``,
either as ``.../<stamp>.csv`` or as ``.../batch=<stamp>/part-....csv``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of a batch stamp, e.g. 2023-10-01-090000.
STAMP_FORMAT = "yyyy-MM-dd-HHmmss"

_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
# The stamp of a raw file path: the last segment when it starts with a date, else the
# value of a batch= folder directly above a final part- file; a final .csv is not kept.
_STAMP = (
    r"^(?:.*/)?(?:([0-9]{4}-[0-9]{2}-[0-9]{2}[^/]*?)(?:\.csv)?"
    r"|batch=([0-9]{4}-[0-9]{2}-[0-9]{2}[^/]*?)(?:\.csv)?/part-[^/]*)$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def batch_stamp(path: Column | str) -> Column:
    """The batch stamp of a raw file path, or NULL.

    The file name wins when it starts with a date; otherwise a ``batch=<stamp>``
    folder directly above a final ``part-...`` file is used.  A final '.csv'
    is not part of the stamp.  One regular expression does both.
    """
    p = _col(path)
    return F.coalesce(
        F.nullif(F.regexp_extract(p, _STAMP, 1), F.lit("")),
        F.nullif(F.regexp_extract(p, _STAMP, 2), F.lit("")),
    )


def stamp_date(stamp: Column | str) -> Column:
    """First ten characters of a stamp as a calendar date; NULL when not a real date."""
    head = F.substring(_col(stamp), 1, 10)
    return F.when(head.rlike(_DATE_PREFIX + "$"), head.try_cast("date"))


def batch_date(path: Column | str) -> Column:
    """The date of the batch a raw file belongs to: its stamp's first ten characters as a date.

    Zones read it from every row's path, so only the ten characters in question, not the whole
    path, meet a regular expression.
    """
    p = _col(path)
    leaf, folder = F.substring_index(p, "/", -1), F.substring_index(F.substring_index(p, "/", -2), "/", 1)
    of_folder = F.when(folder.startswith("batch="), F.substring(folder, len("batch=") + 1, 10))
    return stamp_date(F.when(leaf.startswith("part-"), of_folder).otherwise(leaf))


def stamp_time(stamp: Column | str) -> Column:
    """A ``yyyy-MM-dd-HHmmss`` stamp as a timestamp without time zone; NULL if malformed."""
    s = _col(stamp)
    text = F.concat(
        F.substring(s, 1, 10), F.lit(" "),
        F.substring(s, 12, 2), F.lit(":"), F.substring(s, 14, 2), F.lit(":"), F.substring(s, 16, 2),
    )
    return F.when(
        s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{6}"), text.try_cast("timestamp_ntz")
    )


def path_segment_date_text(path: Column | str, segment: int = 3) -> Column:
    """First ten characters of the 0-based ``segment``-th '/'-separated piece; NULL if missing.

    Empty pieces count, so for ``s3://bucket/transactions/x.csv`` piece 3 is
    ``transactions``.  This is the lake's older date rule.
    """
    return F.substring(F.get(F.split(_col(path), "/", -1), segment), 1, 10)


def path_segment_date(path: Column | str, segment: int = 3) -> Column:
    """path_segment_date_text read as a yyyy-MM-dd date, NULL when it is not one."""
    return stamp_date(path_segment_date_text(path, segment))


def format_stamp(ts: Column | str) -> Column:
    """A timestamp written as a batch stamp, fractions of a second dropped."""
    return F.translate(F.substring(_col(ts).cast("string"), 1, 19), " :", "-")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor((_col(end) - _col(start)).cast("interval second").cast("decimal(20,6)")).cast("bigint")
