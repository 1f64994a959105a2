"""The next-quarter return classes the models predict."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class names from the largest loss to the largest gain.
RETURN_CLASSES = ("high_negative", "negative", "no_return", "positive", "high_positive")

# Boundaries on the quarterly log return: a move of 10% is "high", and a move
# within 0.75% (3% a year spread over four quarters) is no return.
HIGH_RETURN = 0.1
FLAT_RETURN = 0.0075


def return_class(r: Column | str, high: float = HIGH_RETURN,
                 flat: float = FLAT_RETURN) -> Column:
    """Class of a log return; the lowest boundary is closed on the loss side."""
    col = F.col(r) if isinstance(r, str) else r
    return (F.when(col <= -high, F.lit("high_negative"))
            .when(col < -flat, F.lit("negative"))
            .when(col < flat, F.lit("no_return"))
            .when(col < high, F.lit("positive"))
            .when(col >= high, F.lit("high_positive")))
