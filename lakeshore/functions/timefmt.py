"""Time and date columns, computed without depending on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00Z and 10000-01-01T00:00:00Z: the
# range whose instants print as four-digit years.
MIN_EPOCH_MILLIS = -62135596800000
END_EPOCH_MILLIS = 253402300800000

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(epoch_millis) -> Column:
    """Epoch milliseconds as a TIMESTAMP_NTZ holding the UTC wall-clock time.

    Null when the value is null or outside years 1 to 9999.
    """
    ms = _col(epoch_millis)
    in_range = (ms >= F.lit(MIN_EPOCH_MILLIS)) & (ms < F.lit(END_EPOCH_MILLIS))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")  # text to TIMESTAMP_NTZ needs no zone
    return F.when(in_range, F.timestamp_add("MILLISECOND", ms, epoch))


def format_epoch_millis(epoch_millis) -> Column:
    """Epoch milliseconds -> UTC text ``yyyy-MM-dd HH:mm:ss.SSS`` (null stays null)."""
    ms = _col(epoch_millis)
    wall = utc_wall_clock(ms)
    millis = F.lpad(F.pmod(ms, F.lit(1000)).cast("string"), 3, "0")
    return F.when(wall.isNotNull(), F.concat(F.substring(wall.cast("string"), 1, 19), F.lit("."), millis))


def date_partitions(time_text) -> dict[str, Column]:
    """``yyyy/MM/dd`` and zero-padded year, month and day from ``yyyy-MM-dd ...`` text."""
    t = _col(time_text)
    y, m, d = F.substring(t, 1, 4), F.substring(t, 6, 2), F.substring(t, 9, 2)
    return {
        "_partitionByDate": F.when(t.isNotNull(), F.concat_ws("/", y, m, d)),
        "_partitionByYear": F.when(t.isNotNull(), y),
        "_partitionByMonth": F.when(t.isNotNull(), m),
        "_partitionByDay": F.when(t.isNotNull(), d),
    }


def utc_date(ts) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def strict_date(text) -> Column:
    """Date from exact ``yyyy-MM-dd`` text; null when the text is not a valid date."""
    t = _col(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def strict_instant(text) -> Column:
    """The instant of exact ``yyyy-MM-dd HH:mm:ss.ffffff`` UTC text; null when the text is not a valid time."""
    t = _col(text)
    written = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\z")
    return F.when(written, F.concat(t, F.lit("+00:00")).try_cast("timestamp"))


def first_date_in(text) -> Column:
    """The first ``yyyy-MM-dd`` found in a text (such as a file name) as text, or null."""
    found = F.regexp_extract(_col(text), r"(\d{4}-\d{2}-\d{2})", 1)
    return F.when(found != F.lit(""), found)


def date_from_filename(path) -> Column:
    """Date text from the file-name part of a path (not its folders)."""
    name = F.regexp_extract(_col(path), r"([^/]*)$", 1)
    return first_date_in(name)


def folder_day(key) -> Column:
    """The ``yyyy/MM/dd`` folder date inside an object key, as a DATE (null if invalid)."""
    m = F.regexp_extract(_col(key), r"(\d{4})/(\d{2})/(\d{2})/", 0)
    return strict_date(F.when(m != "", F.concat_ws("-", F.substring(m, 1, 4), F.substring(m, 6, 2), F.substring(m, 9, 2))))


def add_date_partitions(df, time_text: str):
    """Add ``yyyy/MM/dd`` and zero-padded year, month and day columns from a time text column."""
    return df.withColumns(date_partitions(F.col(time_text)))
