"""Date and time parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilim.functions.text import col_, trim_unicode


def parse_timestamp(c: Column | str, formats: list[str] | tuple[str, ...]) -> Column:
    """First format that reads the text wins; unreadable text is NULL."""
    x = col_(c)
    return F.coalesce(*[F.try_to_timestamp(x, F.lit(f)) for f in formats])


def parse_day_first_date(c: Column | str) -> Column:
    """Day-first 'd/M/yyyy' with optional zero padding, as a date."""
    return parse_timestamp(c, ["d/M/yyyy"]).cast("date")


QUEUE_END_FORMATS = ("d.M.yyyy H:mm:ss", "d.M.yyyy H:mm")


def parse_queue_end(c: Column | str) -> Column:
    """Queue end text, trimmed, day-first with optional seconds and optional padding."""
    return parse_timestamp(trim_unicode(c), QUEUE_END_FORMATS)


def parse_ledger_period(c: Column | str) -> Column:
    """Sale date text: 'yyyy-MM-dd HH:mm:ss' or 'dd.MM.yyyy' after trimming, as a date.

    Only the format that the third character allows is tried, as a failed try takes many times
    longer than one that succeeds.
    """
    x = trim_unicode(c)
    day_first = F.substring(x, 3, 1) == "."
    return F.when(day_first, parse_timestamp(x, ["dd.MM.yyyy"])).otherwise(parse_timestamp(x, ["yyyy-MM-dd HH:mm:ss"])).cast("date")


def snapshot_date(source_file: Column | str, prefix: str = "LoomAlloc") -> Column:
    """The 8 characters after ``prefix`` in a workbook name read as yyyyMMdd; time digits ignored."""
    digits = F.regexp_extract(col_(source_file), prefix + "(.{8})", 1)
    return F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date")


def deadline_at(day: Column | str, hour: int = 9, minute: int = 0, days: int = 1) -> Column:
    """Timestamp ``days`` after ``day`` at hour:minute."""
    d = F.date_add(col_(day), days)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(hour), F.lit(minute), F.lit(0))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from start to end as a wall clock shows them, whatever the session's time zone and its
    clock changes; exact to the microsecond, may be negative."""

    def shown(c: Column | str) -> Column:
        return F.unix_micros(F.from_utc_timestamp(col_(c), F.current_timezone()))

    return (shown(end) - shown(start)) / F.lit(3_600_000_000.0)


def month_start(c: Column | str) -> Column:
    return F.trunc(col_(c), "month")


def month_name(c: Column | str) -> Column:
    """Full English month name ('January')."""
    return F.date_format(col_(c), "MMMM")


def weekday_name(c: Column | str) -> Column:
    """Full English weekday name ('Monday')."""
    return F.date_format(col_(c), "EEEE")


def weekday_no(c: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(col_(c)) + 1


# Season buckets of a calendar month.
SEASONS = {"low": (1, 2, 3, 4), "mid": (5, 6, 7, 12), "high": (8, 9, 10, 11)}


def season_of(month_no: Column | str, mapping: dict[str, tuple[int, ...]] = SEASONS) -> Column:
    out = None
    for name, months in mapping.items():
        cond = col_(month_no).isin(list(months))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out
