"""Date and time helpers. Days and hours are in UTC, regardless of the session time zone."""

from calendar import monthrange
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_utc(timestamp: datetime | None = None) -> datetime:
    """Convert ``timestamp`` to UTC, defaulting to the current time. Naive datetimes are treated as UTC."""
    if timestamp is None:
        return datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def timestamp_lit(timestamp: datetime) -> Column:
    return F.lit(as_utc(timestamp))


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)


def days_before(day: date, days: int) -> date:
    return day - timedelta(days=days)


def subtract_months(day: date, months: int) -> date:
    """Subtract ``months`` from ``day``, clamping to the last day of the resulting month."""
    year, month = divmod(12 * day.year + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def date_in_last_days(column: str, as_of: date, days: int) -> Column:
    """Check whether the date is on or after ``as_of - days``. 7 days match eight dates, plus any future dates."""
    return F.col(column) >= F.lit(days_before(as_of, days))


def timestamp_in_last_days(column: str, as_of: date, days: int) -> Column:
    """Timestamp version of ``date_in_last_days``. The window starts at midnight."""
    return F.col(column) >= timestamp_lit(start_of_day(days_before(as_of, days)))


def date_in_next_days(column: str, as_of: date, days: int) -> Column:
    """Check whether the date is between ``as_of`` and ``as_of + days``, inclusive."""
    return F.col(column).between(F.lit(as_of), F.lit(as_of + timedelta(days=days)))


def date_isin(column: str, dates: set[date | None]) -> Column:
    """Check whether the date is in ``dates``, where ``None`` matches a null date."""
    date_literals = (
        ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(dates - {None}))
        or "NULL"
    )
    return F.expr(
        f"{column} IN ({date_literals})"
        + (f" OR {column} IS NULL" if None in dates else "")
    )


def utc_day(column: str) -> Column:
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({column}) / 86400) AS INT))"
    )


def utc_hour(column: str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.expr(f"CAST(pmod(unix_seconds({column}), 86400) DIV 3600 AS INT)")


def hour_start(column: str) -> Column:
    return F.expr(f"timestamp_seconds(floor(unix_seconds({column}) / 3600) * 3600)")


def week_start(column: str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(column, "week")


def get_week_dates(day: date) -> list[date]:
    """Return the seven dates of the week containing ``day``, starting on Monday."""
    return [day + timedelta(days=offset - day.weekday()) for offset in range(7)]
