"""Column expressions: built-in Spark functions composed for this domain.

Everything here returns a ``Column`` and stays inside whole-stage codegen.
"""

from tillsense.functions.flags import (
    any_flag,
    canonical_region,
    out_of_range,
    plausible_reading,
    tier,
)
from tillsense.functions.money import as_money, money_sum, money_total
from tillsense.functions.times import (
    calendar_day,
    folder_date,
    hour_of_day,
    month_start,
    parse_feed_time,
    parse_message_time,
)

__all__ = [
    "any_flag",
    "as_money",
    "calendar_day",
    "canonical_region",
    "folder_date",
    "hour_of_day",
    "money_sum",
    "money_total",
    "month_start",
    "out_of_range",
    "parse_feed_time",
    "parse_message_time",
    "plausible_reading",
    "tier",
]
