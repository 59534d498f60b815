"""Business parameters shared by every report."""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal
from zoneinfo import ZoneInfo

# Period labels of the account table and their lookback in days.
DEFAULT_PERIODS = (("DAILY", 1), ("WEEKLY", 7), ("BIWEEKLY", 15), ("MONTHLY", 30))


@dataclass(frozen=True)
class ReportSettings:
    """Parameters of one reporting run.

    ``as_of`` is the business date (the reports' ``CURRENT_DATE``). Epoch columns of
    the ledger are compared with day boundaries computed here in ``time_zone``, so
    the comparisons stay on raw columns and reach the Parquet scan as filters.
    """

    as_of: dt.date = field(default_factory=dt.date.today)
    time_zone: str = "UTC"
    # Ledger rows stamped before this hour of the business day belong to yesterday.
    cutoff_hours: int = 2
    # Account rows whose P&L or equity is within this amount of zero are left out.
    material_threshold: Decimal = Decimal("0.1")
    periods: tuple[tuple[str, int], ...] = DEFAULT_PERIODS
    top_n: int = 10
    # The live chart adds today's P&L balance entries in their own currencies, as it
    # always has; set this to convert them to EUR like the other parts.
    convert_balance_entries: bool = False
    # Dimension tables at most this many rows are broadcast; larger ones are shuffled.
    broadcast_max_rows: int = 200_000

    @property
    def day_start_epoch(self) -> int:
        """Epoch seconds of 00:00 on ``as_of`` in ``time_zone``."""
        if self.time_zone.upper() == "UTC":
            return calendar.timegm(self.as_of.timetuple())
        start = dt.datetime.combine(self.as_of, dt.time(0), ZoneInfo(self.time_zone))
        return int(start.timestamp())

    @property
    def cutoff_epoch(self) -> int:
        """Epoch seconds of the daily cutoff (00:00 plus ``cutoff_hours``)."""
        return self.day_start_epoch + self.cutoff_hours * 3600

    def lookback(self, days: int) -> dt.date:
        return self.as_of - dt.timedelta(days=days)
