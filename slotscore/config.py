"""Business constants and run parameters of the review-facts job.

Everything that decides a number in a fact table lives here, so that a
change of rule is a change of one value.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Hour at which each time-of-day slot ends (half-open ranges): before 8 is
# early, 8-10 breakfast, 11-15 lunch, 16-18 afternoon, from 19 dinner.  The
# dinner start also opens the weekend on Friday.
SLOT_END_HOURS = (8, 11, 16, 19)

# Slot labels, in slot order.
SLOT_LABELS = (
    "01 - Early",
    "02 - Breakfast",
    "03 - Lunch",
    "04 - Afternoon",
    "05 - Dinner",
)

# Full English weekday names, Monday (weekday 0) to Sunday (weekday 6).
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Prefixes of slot_weektime for working-week and weekend times.
WEEK_PREFIX = "week_"
WEEKEND_PREFIX = "weekend_"

# Review reason recode: raw option label -> canonical label.  Matching is
# exact (case, spaces and punctuation count); values not listed pass through.
OPTION_RECODE = {
    "Missing item(s)": "It wasn't what I ordered (missing items[s])",
    "It wasn't what I ordered": "It wasn't what I ordered (missing items[s])",
    "Great experience": "Exactly as I ordered (great experience)",
    "Exactly as I ordered": "Exactly as I ordered (great experience)",
    "Food quality": "Food & Ingredients quality",
    "Ingredient's quality": "Food & Ingredients quality",
    "Put all ingredients": "Food & Ingredients quality",
}

# Product gate: keep products with at least this many days per review ...
GATE_MIN_DAYS_PER_REVIEW = 4.0
# ... and strictly more reviews than this.
GATE_MIN_REVIEWS_EXCLUSIVE = 4

# Only order lines of this type are products.
PRODUCT_LINE_TYPE = "product"

# Review source code whose reviews are read for every run.
DEFAULT_REVIEW_APP = "RP"

# Run app codes: accepted code (upper-cased) -> (order-line app value, fact tag).
APP_CODES = {
    "RP": ("rappi", "RP"),
    "RAPPI": ("rappi", "RP"),
    "PEYA": ("peya", "PEYA"),
}

# Target table names of the three facts.
SLOT_FACT_TABLE = "fct_ops_orders_score_slottime"
OPTION_FACT_TABLE = "fct_ops_orders_score_slottime_options"
PRODUCT_FACT_TABLE = "fct_ops_orders_score_slottime_products"


def resolve_app(code: str) -> tuple[str, str]:
    """Map a run app code to (order-line app value, fact tag).

    'RP' and 'RAPPI' in any case select 'rappi' lines tagged 'RP'; 'PEYA'
    selects 'peya' tagged 'PEYA'.  Anything else is rejected before any read.
    """
    if code is None:
        raise ValueError("app code is required")
    key = str(code).strip().upper()
    if key not in APP_CODES:
        raise ValueError(f"unknown app code {code!r}; expected one of {sorted(APP_CODES)}")
    return APP_CODES[key]


def previous_month_start(as_of: dt.date) -> dt.date:
    """First day of the calendar month before ``as_of``."""
    first = as_of.replace(day=1)
    return (first - dt.timedelta(days=1)).replace(day=1)


def window_months(as_of: dt.date) -> tuple[str, str]:
    """'yyyy-MM' of the month before ``as_of`` and of its own month."""
    return previous_month_start(as_of).strftime("%Y-%m"), as_of.strftime("%Y-%m")


def as_date(value) -> dt.date:
    """Accept a date, datetime or ISO 'yyyy-MM-dd' text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class RunParams:
    """Parameters of one run of the facts job.

    ``history`` rebuilds everything; otherwise the run covers reviews of the
    current and previous month of ``as_of`` and order lines loaded since the
    first day of the previous month.  ``as_of`` defaults to today.
    """

    country: str = "AR"
    app: str = "RP"
    history: bool = False
    as_of: dt.date | None = None
    review_app: str = DEFAULT_REVIEW_APP
    min_days_per_review: float = GATE_MIN_DAYS_PER_REVIEW
    min_reviews_exclusive: int = GATE_MIN_REVIEWS_EXCLUSIVE

    def __post_init__(self):
        object.__setattr__(self, "country", str(self.country).strip().upper())
        resolve_app(self.app)
        if self.as_of is not None:
            object.__setattr__(self, "as_of", as_date(self.as_of))

    @property
    def line_app(self) -> str:
        return resolve_app(self.app)[0]

    @property
    def app_tag(self) -> str:
        return resolve_app(self.app)[1]

    @property
    def run_date(self) -> dt.date:
        return self.as_of if self.as_of is not None else dt.date.today()
