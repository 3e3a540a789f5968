"""Publication-time expressions, independent of the session time zone.

``published_at`` arrives as free text. Only ISO-8601 shapes are trusted:
``yyyy-MM-dd``, optionally followed by 'T' or a space and ``HH:mm:ss`` with an
optional fraction and an optional ``Z`` or ``+HH:mm``/``-HH:mm`` offset. Text
without an offset is UTC; a bare date is midnight UTC. Anything else, and
impossible dates or times, give NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT = (r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)"
               r"(Z|[+-]\d{2}:\d{2})?)?\z")
LEADING_DATE = r"^(\d{4}-\d{2}-\d{2})(?:\z|[T ])"

MARKET_OPEN_HOUR = 9
MARKET_CLOSE_HOUR = 16


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """The instant written in ``text``, or NULL when it is not a valid ISO time."""
    t = _col(text)
    ok = t.rlike(ISO_INSTANT)
    date = F.regexp_extract(t, ISO_INSTANT, 1)
    time = F.regexp_extract(t, ISO_INSTANT, 2)
    zone = F.regexp_extract(t, ISO_INSTANT, 3)
    canonical = F.concat(
        date, F.lit("T"),
        F.when(time == "", F.lit("00:00:00")).otherwise(time),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.when(ok, canonical.try_cast("timestamp"))


def leading_date(text: Column | str) -> Column:
    """The date written at the start of ``text`` (offsets ignored), else NULL."""
    t = _col(text)
    d = F.regexp_extract(t, LEADING_DATE, 1)
    return F.when(t.rlike(LEADING_DATE), d.try_cast("date"))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as a zone-free timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_hour(ts: Column | str) -> Column:
    """Hour 0 to 23 of the instant in UTC."""
    return F.hour(utc_wall_clock(ts))


def utc_day_of_week(ts: Column | str) -> Column:
    """Weekday of the instant in UTC: 1 is Sunday, 7 is Saturday."""
    return F.dayofweek(utc_wall_clock(ts))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of the instant in UTC."""
    return F.to_date(utc_wall_clock(ts))


def market_hours(hour: Column | str, open_hour: int = MARKET_OPEN_HOUR,
                 close_hour: int = MARKET_CLOSE_HOUR) -> Column:
    """True when the hour is within [open_hour, close_hour]; NULL gives False."""
    return F.coalesce(_col(hour).between(open_hour, close_hour), F.lit(False))


def utc_iso_text(ts: Column | str) -> Column:
    """The instant as ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00``."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def publish_time_columns(published_at: Column | str = "published_at") -> dict[str, Column]:
    """The five publication-time features of a ``published_at`` text column."""
    ts = parse_instant(published_at)
    hour = utc_hour(ts)
    return {
        "publish_timestamp": ts,
        "publish_date": leading_date(published_at),
        "publish_hour": hour,
        "publish_day_of_week": utc_day_of_week(ts),
        "is_market_hours": market_hours(hour),
    }
