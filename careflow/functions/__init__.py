"""Column expressions and reusable scans shared by the operators."""

from careflow.functions.time import (date_midnight, micros_between, seconds_between,
                                     utc_date, utc_day_number, utc_midnight, utc_month_start)
from careflow.functions.scan import neighbor_values, running_aggregates
from careflow.functions.numbering import dense_number

__all__ = [
    "date_midnight", "micros_between", "seconds_between", "utc_date", "utc_day_number",
    "utc_midnight", "utc_month_start", "neighbor_values", "running_aggregates", "dense_number",
]
