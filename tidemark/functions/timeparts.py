"""Time partition widths and UTC time literals.

Report times are ``timestamp_ntz`` values meaning UTC wall-clock time. All bucket
arithmetic here uses calendar fields (date, hour, minute, second) of the value
itself, so it does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)
_CALENDAR = ("day", "week", "month", "year")


def ntz(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for a naive UTC datetime."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def instant(value: dt.datetime) -> Column:
    """A ``timestamp`` (instant) literal for a naive UTC datetime."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f") + "Z").cast("timestamp")


def epoch_seconds(c: Column) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock timestamp."""
    days = F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.floor(F.second(c)).cast("long")


def from_epoch_seconds(s: Column) -> Column:
    day = F.floor(s / F.lit(86400)).cast("int")
    rest = (s - day.cast("long") * 86400).cast("int")
    midnight = F.date_add(F.lit("1970-01-01").cast("date"), day).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), rest)


def _monday(d: Column) -> Column:
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


@dataclass(frozen=True)
class Width:
    """A partition or group width.

    ``seconds`` is a fixed duration aligned to the UTC epoch; otherwise ``unit`` is a
    calendar unit: day, week (starting Monday), month or year.
    """

    seconds: int | None = None
    unit: str | None = None

    @staticmethod
    def parse(text: "str | Width | dt.timedelta") -> "Width":
        if isinstance(text, Width):
            return text
        if isinstance(text, dt.timedelta):
            return Width(seconds=int(text.total_seconds()))
        m = re.fullmatch(r"\s*(\d+)?\s*([a-zA-Z]+?)s?\s*", text)
        if not m:
            raise ValueError(f"cannot read width {text!r}")
        n = int(m.group(1) or 1)
        unit = m.group(2).lower()
        fixed = {"second": 1, "sec": 1, "minute": 60, "min": 60, "hour": 3600, "h": 3600}
        if unit in fixed:
            return Width(seconds=n * fixed[unit])
        if unit in _CALENDAR:
            if n != 1:
                if unit == "day":
                    return Width(seconds=n * 86400)
                if unit == "week":
                    raise ValueError("only one-week calendar widths are supported")
                if unit == "month" and 12 % n == 0:
                    return Width(unit=f"{n}month")
                raise ValueError(f"unsupported width {text!r}")
            return Width(unit=unit)
        raise ValueError(f"unknown width unit in {text!r}")

    # -- column expressions -------------------------------------------------
    def start(self, c: Column) -> Column:
        """Start of the width-aligned range holding ``c``."""
        if self.seconds is not None:
            w = F.lit(self.seconds)
            s = epoch_seconds(c)
            return from_epoch_seconds(F.floor(s / w).cast("long") * w)
        d = c.cast("date")
        if self.unit == "day":
            return d.cast("timestamp_ntz")
        if self.unit == "week":
            return _monday(d).cast("timestamp_ntz")
        if self.unit == "year":
            return F.trunc(d, "year").cast("timestamp_ntz")
        months = self._months()
        first = F.trunc(d, "month")
        offset = F.pmod(F.month(first) - 1, F.lit(months))
        return F.add_months(first, -offset).cast("timestamp_ntz")

    def end(self, start: Column) -> Column:
        """End of the range starting at ``start``."""
        if self.seconds is not None:
            return from_epoch_seconds(epoch_seconds(start) + F.lit(self.seconds))
        if self.unit == "day":
            return (F.date_add(start.cast("date"), 1)).cast("timestamp_ntz")
        if self.unit == "week":
            return (F.date_add(start.cast("date"), 7)).cast("timestamp_ntz")
        return F.add_months(start.cast("date"), self._months()).cast("timestamp_ntz")

    def plus(self, t: Column) -> Column:
        """``t`` moved forward by one width (``t`` need not be aligned)."""
        if self.seconds is not None:
            return t + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(self.seconds))
        if self.unit == "day":
            return t + F.expr("INTERVAL 1 DAY")
        if self.unit == "week":
            return t + F.expr("INTERVAL 7 DAYS")
        return t + F.make_ym_interval(F.lit(0), F.lit(self._months()))

    def shorter(self, p_start: Column, p_end: Column) -> Column:
        """True when the range [p_start, p_end) is shorter than this width."""
        return p_end < self.plus(p_start)

    def _months(self) -> int:
        if self.unit == "year":
            return 12
        if self.unit == "month":
            return 1
        return int(self.unit[: -len("month")])

    # -- driver-side values -------------------------------------------------
    def start_of(self, t: dt.datetime) -> dt.datetime:
        if self.seconds is not None:
            s = int((t - EPOCH).total_seconds() // self.seconds) * self.seconds
            return EPOCH + dt.timedelta(seconds=s)
        d = dt.datetime(t.year, t.month, t.day)
        if self.unit == "day":
            return d
        if self.unit == "week":
            return d - dt.timedelta(days=d.weekday())
        m = self._months()
        month0 = (t.month - 1) // m * m
        return dt.datetime(t.year, month0 + 1, 1)

    def shift(self, t: dt.datetime, n: int) -> dt.datetime:
        """``t`` moved by ``n`` widths (calendar months clamp to the month's end)."""
        if self.seconds is not None:
            return t + dt.timedelta(seconds=self.seconds * n)
        if self.unit == "day":
            return t + dt.timedelta(days=n)
        if self.unit == "week":
            return t + dt.timedelta(days=7 * n)
        total = t.year * 12 + (t.month - 1) + self._months() * n
        y, mo = divmod(total, 12)
        import calendar

        day = min(t.day, calendar.monthrange(y, mo + 1)[1])
        return t.replace(year=y, month=mo + 1, day=day)


HOUR = Width(seconds=3600)
DAY = Width(unit="day")


def hour_start(c: Column) -> Column:
    return HOUR.start(c)


def partition_key(c: Column) -> Column:
    """The long ``yyyyMMddHHmmss`` used in partition folder names."""
    return (
        F.year(c).cast("long") * 10_000_000_000
        + F.month(c).cast("long") * 100_000_000
        + F.dayofmonth(c).cast("long") * 1_000_000
        + F.hour(c).cast("long") * 10_000
        + F.minute(c).cast("long") * 100
        + F.floor(F.second(c)).cast("long")
    )


def from_partition_key(k: Column) -> Column:
    """Inverse of :func:`partition_key`."""
    return F.make_timestamp_ntz(
        (k / 10_000_000_000).cast("int"),
        ((k / 100_000_000) % 100).cast("int"),
        ((k / 1_000_000) % 100).cast("int"),
        ((k / 10_000) % 100).cast("int"),
        ((k / 100) % 100).cast("int"),
        (k % 100).cast("int"),
    )


def time_of_key(k: int) -> dt.datetime:
    return dt.datetime.strptime(str(k), "%Y%m%d%H%M%S")


def as_naive_utc(value) -> dt.datetime:
    """Accept a datetime (naive = UTC, aware = converted) or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value
