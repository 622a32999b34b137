"""Run parameters: reference date, month window, products and code lists.

A monthly run is defined by a reference date (always the first of a month)
and a product.  Everything that depends on the calendar is derived here in
plain Python and handed to Spark as literals, so that Catalyst can fold the
bounds into the scan filters.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, field

DEFAULT_REFERENCE_DATE = dt.date(2026, 7, 1)

# Valid customer numbers are whole numbers in this closed range.
CUSTOMER_MIN = 5_000_000_000
CUSTOMER_MAX = 7_000_000_000

# Names of the two exclusion lists in the excluded-accounts table.
PROMOTIONAL_LIST = "aktionsgeschaeft"
SMALL_PARCEL_LIST = "kleinpaket"

# Upper class edges in kg for the weight histogram, and the column names of
# the classes (the last class holds everything above the last edge).
WEIGHT_CLASS_EDGES = (1.0, 2.0, 5.0, 10.0, 20.0, 31.5)
WEIGHT_CLASS_NAMES = (
    "gewicht_bis01kg",
    "gewicht_bis02kg",
    "gewicht_bis05kg",
    "gewicht_bis10kg",
    "gewicht_bis20kg",
    "gewicht_bis31_5kg",
    "gewicht_ue31_5kg",
)

# Profile horizons in months.
PROFILE_HORIZONS = (1, 3, 6, 9, 12)

# Days an announcement may precede the first day of a month and still count
# for that month's shipments.
ANNOUNCEMENT_LOOKBACK_DAYS = 30


def add_months(day: dt.date, months: int) -> dt.date:
    """The first day of the month ``months`` after the month of ``day``."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def month_key(day: dt.date, offset: int = 0) -> int:
    """``yyyyMM`` key of the month ``offset`` months from ``day``."""
    first = add_months(day, offset)
    return first.year * 100 + first.month


def first_day(key: int) -> dt.date:
    return dt.date(key // 100, key % 100, 1)


def last_day(key: int) -> dt.date:
    year, month = key // 100, key % 100
    return dt.date(year, month, calendar.monthrange(year, month)[1])


def month_keys(start: int, end: int) -> list[int]:
    """All ``yyyyMM`` keys from ``start`` to ``end`` inclusive."""
    keys, day = [], first_day(start)
    while day.year * 100 + day.month <= end:
        keys.append(day.year * 100 + day.month)
        day = add_months(day, 1)
    return keys


def day_key(day: dt.date) -> int:
    """``yyyyMMdd`` number of a date."""
    return day.year * 10000 + day.month * 100 + day.day


def as_date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return DEFAULT_REFERENCE_DATE
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    if value.day != 1:
        raise ValueError(f"reference date must be the first of a month, got {value}")
    return value


@dataclass(frozen=True)
class MonthWindow:
    """A closed range of ``yyyyMM`` months."""

    first: int
    last: int

    @property
    def keys(self) -> list[int]:
        return month_keys(self.first, self.last)

    @property
    def first_day(self) -> dt.date:
        return first_day(self.first)

    @property
    def last_day(self) -> dt.date:
        return last_day(self.last)

    @property
    def years(self) -> tuple[int, int]:
        return self.first // 100, self.last // 100


def month_ranges(keys: Iterable[int]) -> list[MonthWindow]:
    """Months as few windows without gaps."""
    ranges: list[MonthWindow] = []
    for key in sorted(set(keys)):
        if ranges and month_key(first_day(ranges[-1].last), 1) == key:
            ranges[-1] = MonthWindow(ranges[-1].first, key)
        else:
            ranges.append(MonthWindow(key, key))
    return ranges


def closed_months(reference: dt.date, count: int = 12) -> MonthWindow:
    """The ``count`` closed months before the reference month: m(-count)..m(-1)."""
    return MonthWindow(month_key(reference, -count), month_key(reference, -1))


def weight_months(reference: dt.date, first_offset: int = -11, last_offset: int = 1) -> MonthWindow:
    """Months of the shipment-weight extract: by default m(-11)..m(+1)."""
    return MonthWindow(month_key(reference, first_offset), month_key(reference, last_offset))


@dataclass(frozen=True)
class Product:
    """A product line: its ids in the cost report, its procedure code and driver table."""

    name: str
    cost_product_ids: tuple[int, ...]
    procedure: str
    price_lists: tuple[str, ...]
    uses_letter_rule: bool


# Price-condition code lists: materials that qualify a price row, the price
# lists of each product, and the letters that mark a parcel price list.
LISTED_MATERIALS = ("", "MT1001", "MT1002", "MT1005", "MT2001", "MT2002")
PARCEL_PRICE_LISTS = ("PA01", "PA02", "PB10", "PD04", "PF20")
GOODS_MAIL_PRICE_LISTS = ("WP01", "WP02")
PARCEL_LIST_LETTERS = "[QLZ]"

PRODUCTS = {
    "paket": Product("paket", (1,), "01", PARCEL_PRICE_LISTS, True),
    "warenpost": Product("warenpost", (34, 35), "62", GOODS_MAIL_PRICE_LISTS, False),
}


def product(name: str | Product = "paket") -> Product:
    """Look up a product by name, ignoring case; unknown names are rejected."""
    if isinstance(name, Product):
        return name
    key = (name or "").strip().lower()
    if key not in PRODUCTS:
        raise ValueError(f"unknown product {name!r}; expected one of {sorted(PRODUCTS)}")
    return PRODUCTS[key]


@dataclass(frozen=True)
class PriceCodes:
    """Code lists used to select and clean price conditions."""

    materials: tuple[str, ...] = LISTED_MATERIALS
    letters: str = PARCEL_LIST_LETTERS
    extra_lists: tuple[str, ...] = field(default_factory=tuple)
