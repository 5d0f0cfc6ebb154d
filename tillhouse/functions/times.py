"""UTC timestamp and date helpers that are independent of the session time zone."""

from datetime import UTC, datetime


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> str:
    """Return a SQL timestamp literal in UTC."""
    return f"TIMESTAMP '{to_utc(dt).isoformat()}'"


def date_literal(dt: datetime) -> str:
    """Return a SQL date literal for the UTC date of ``dt``."""
    return f"DATE '{to_utc(dt).date().isoformat()}'"


def utc_day(timestamp: str) -> str:
    """Extract the UTC date from a timestamp expression."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"
