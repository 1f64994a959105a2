"""Column expressions shared by the jobs."""

from quarterline.functions.dates import (
    parse_compact_date, quarter_end, next_quarter_end, quarter_label, shift_quarter)
from quarterline.functions.numeric import (
    ieee_div, round_half_even, log_return, replace_infinite, is_finite)
from quarterline.functions.labels import (
    RETURN_CLASSES, return_class, HIGH_RETURN, FLAT_RETURN)
from quarterline.functions.text import decode_apostrophes, normalize_column_names

__all__ = [
    "parse_compact_date", "quarter_end", "next_quarter_end", "quarter_label", "shift_quarter",
    "ieee_div", "round_half_even", "log_return", "replace_infinite",
    "is_finite", "RETURN_CLASSES", "return_class", "HIGH_RETURN",
    "FLAT_RETURN", "decode_apostrophes", "normalize_column_names",
]
