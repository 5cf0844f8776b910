"""Run times for backfills."""

from datetime import datetime


def month_starts(
    start: datetime, end: datetime, every: int = 1
) -> tuple[datetime, ...]:
    """Return midnight month starts, `every` months apart, from `start`'s month through `end`'s."""
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month, every)
    return tuple(datetime(month // 12, month % 12 + 1, 1) for month in months)


# Default backfill schedules, covering 2024 and 2025.
QUARTERS = month_starts(datetime(2024, 1, 1), datetime(2026, 1, 1), every=3)
HALF_YEARS = month_starts(datetime(2024, 7, 1), datetime(2026, 1, 1), every=6)
YEARS = month_starts(datetime(2025, 1, 1), datetime(2026, 1, 1), every=12)
