"""Run parameters and business constants.

A ``RunContext`` carries the dates a load works on.  Every plan takes its
dates from the context instead of calling ``current_date()``, so a re-run for
an old day gives the same answer as the original run did.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from zoneinfo import ZoneInfo


@dataclass(frozen=True)
class Codes:
    """Business constants of the route-sales system (ids of code-list rows)."""

    # Product hierarchy levels, leaf to root: SKU, line, segment, category, brand, company.
    level_sku: int = 5
    level_line: int = 4
    level_segment: int = 3
    level_category: int = 2
    level_brand: int = 1
    level_company: int = 6
    # Units of measure.
    uom_piece: int = 860
    uom_tray: int = 861
    # Seller types.
    seller_delivery: int = 909
    seller_van_sale: int = 910
    seller_presale: int = 911
    # Position levels.
    position_manager: int = 5
    position_supervisor: int = 7
    position_seller: int = 8
    # Unit names used by the van-load fact (case counts) and by the order facts.
    van_load_units: tuple[str, str, str] = ("Tray", "Bag", "Piece")
    order_units: tuple[str, str, str] = ("TRAY", "BAG", "PIECE")
    # Cost centre whose routes feed the cost-centre order fact.
    cost_centre: str = "561"
    # Van-load status letters: accepted, pending, rejected.
    load_accepted: str = "A"
    load_pending: str = "I"
    load_rejected: str = "R"
    # Address rows: delivery and invoice address types, retailer customer type.
    address_delivery: int = 742
    address_invoice: int = 741
    customer_retailer: int = 798


CODES = Codes()


@dataclass(frozen=True)
class RunContext:
    """Dates of one run.

    ``day`` is the business day being loaded (by default yesterday in the
    business time zone); ``today`` is the run date, used by rules that look
    at what is still due.  ``window`` is the change-audit window
    ``[begin, end]`` (both ends at 00:00, both included).
    """

    day: dt.date
    today: dt.date
    zone: str = "America/Mexico_City"
    codes: Codes = field(default=CODES)

    @staticmethod
    def for_day(day: dt.date | str, today: dt.date | str | None = None) -> "RunContext":
        d = _as_date(day)
        t = _as_date(today) if today is not None else d + dt.timedelta(days=1)
        return RunContext(day=d, today=t)

    @staticmethod
    def yesterday(zone: str = "America/Mexico_City", now: dt.datetime | None = None) -> "RunContext":
        """Context of a nightly run: the business day is yesterday in ``zone``."""
        now = now or dt.datetime.now(dt.timezone.utc)
        local_today = now.astimezone(ZoneInfo(zone)).date()
        return RunContext(day=local_today - dt.timedelta(days=1), today=local_today, zone=zone)

    @property
    def window(self) -> tuple[dt.date, dt.date]:
        """Change-audit window: from the business day to the run date."""
        return self.day, self.today

    def days_back(self, n: int) -> dt.date:
        return self.today - dt.timedelta(days=n)


def _as_date(v: dt.date | str) -> dt.date:
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v))
