"""Date expressions: compact date text, calendar quarters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_compact_date(c: Column | str, formats: tuple[str, ...] = ("yyyyMMdd",)) -> Column:
    """Parse date text; text that is not a valid date in any format is null."""
    col = F.col(c) if isinstance(c, str) else c
    parsed = [F.try_to_date(col, fmt) for fmt in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def quarter_end(d: Column | str) -> Column:
    """Last calendar day of the quarter holding ``d``."""
    col = F.col(d) if isinstance(d, str) else d
    return F.last_day(F.add_months(F.trunc(col, "quarter"), 2))


def next_quarter_end(p: Column | str) -> Column:
    """Last calendar day of the quarter after the one holding ``p``."""
    col = F.col(p) if isinstance(p, str) else p
    return F.last_day(F.add_months(quarter_end(col), 3))


def quarter_label(d: Column | str) -> Column:
    """Quarter label such as ``2009Q2``."""
    col = F.col(d) if isinstance(d, str) else d
    return F.date_format(col, "yyyy'Q'Q")


def shift_quarter(q: dt.date, n: int) -> dt.date:
    """The quarter end ``n`` quarters after the quarter end ``q`` (driver side)."""
    months = q.year * 12 + (q.month - 1) + 3 * n
    y, m = divmod(months + 1, 12)
    return dt.date(y, m + 1, 1) - dt.timedelta(days=1)
