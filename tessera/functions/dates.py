"""Strict day parsing and calendar attributes.

Feeds mix day layouts (``dd-MM-yyyy`` in one, ``yyyy-MM-dd`` in another,
``MM/dd/yyyy`` now and then). ``parse_date`` accepts text only when it has
exactly the shape of a layout and names a real day; anything else is null,
never an error, so one bad row cannot fail a job.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Layout tokens and the exact text shape each one accepts.
_TOKEN_SHAPES = [("yyyy", r"\d{4}"), ("MMM", r"[A-Za-z]{3}"), ("MM", r"\d{2}"),
                 ("dd", r"\d{2}"), ("yy", r"\d{2}")]


def _shape_regex(fmt: str) -> str:
    if "mm" in fmt or "HH" in fmt or "ss" in fmt:
        # A minute field in a day layout silently files every day under
        # January; refuse it rather than parse wrongly.
        raise ValueError(f"day layout {fmt!r} has a time-of-day field; use MM for months")
    out, i = [], 0
    while i < len(fmt):
        for token, shape in _TOKEN_SHAPES:
            if fmt.startswith(token, i):
                out.append(shape)
                i += len(token)
                break
        else:
            out.append(re.escape(fmt[i]))
            i += 1
    return "^" + "".join(out) + "$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(col: Column | str, formats: Sequence[str] | str) -> Column:
    """The first layout in ``formats`` that fits the text exactly, as a date.

    Text that fits no layout, or names an impossible day, gives null.
    """
    c = _as_col(col)
    fmts = [formats] if isinstance(formats, str) else list(formats)
    parsed = [F.when(c.rlike(_shape_regex(f)), F.try_to_date(c, f)) for f in fmts]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def pad_left(col: Column | str, width: int, pad: str = "0") -> Column:
    """Left-pads text to ``width``; longer text is cut to ``width``."""
    return F.lpad(_as_col(col).cast("string"), width, pad)


def concat_columns(sep: str, *cols: Column | str) -> Column:
    """Joins the values with ``sep``, skipping nulls."""
    return F.concat_ws(sep, *[_as_col(c).cast("string") for c in cols])


def month_year_to_date(month: Column | str, year: Column | str) -> Column:
    """First day of the month given by separate month (1-12) and year numbers.

    A null or out-of-range month, or a null year, gives null.
    """
    m, y = _as_col(month), _as_col(year)
    valid = m.isNotNull() & y.isNotNull() & m.between(1, 12) & y.between(1, 9999)
    text = concat_columns("", pad_left(m, 2), pad_left(y, 4))
    return F.when(valid, F.try_to_date(text, "MMyyyy"))


def month_name_to_date(col: Column | str) -> Column:
    """Text like ``Jan-2021`` or ``Jan-21`` to the first day of that month."""
    c = F.initcap(F.lower(_as_col(col)))
    return parse_date(c, ["MMM-yyyy", "MMM-yy"])


def calendar_features(df: DataFrame, time: str = "date", prefix: str = "") -> DataFrame:
    """Adds the calendar attributes the demand model uses.

    ``month``, ``day_of_month``, ``day_of_year``, ISO ``week_of_year``,
    ``day_of_week`` (Monday 0 to Sunday 6), ``year``, ``is_wknd`` (1 for
    Friday, Saturday and Sunday: the demand model counts Friday as weekend),
    ``is_month_start`` and ``is_month_end`` (0/1 integers).
    """
    t = F.col(time)
    dow = F.weekday(t)
    return df.withColumns({
        f"{prefix}month": F.month(t),
        f"{prefix}day_of_month": F.dayofmonth(t),
        f"{prefix}day_of_year": F.dayofyear(t),
        f"{prefix}week_of_year": F.weekofyear(t),
        f"{prefix}day_of_week": dow,
        f"{prefix}year": F.year(t),
        f"{prefix}is_wknd": (dow >= 4).cast("int"),
        f"{prefix}is_month_start": (F.dayofmonth(t) == 1).cast("int"),
        f"{prefix}is_month_end": (t == F.last_day(t)).cast("int"),
    })
