"""Column expressions: exact money arithmetic, rounding, trimming and months."""

from metricgate.functions.numeric import (exact_decimal_sum, exact_sum, is_finite, ratio,
                                          round_half_away)
from metricgate.functions.text import month_close, month_key, previous_month, trim_spaces

__all__ = [
    "exact_decimal_sum", "exact_sum", "is_finite", "ratio", "round_half_away",
    "month_close", "month_key", "previous_month", "trim_spaces",
]
