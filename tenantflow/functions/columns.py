"""Column expressions shared by the reports.

All helpers return ``Column`` objects made of Spark built-ins, so they stay
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenantflow.config import STATUS_NAMES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def business_date(ts, offset_hours: int = 3) -> Column:
    """Business day of a UTC instant, independent of the session time zone."""
    seconds = F.unix_seconds(_col(ts)) + F.lit(offset_hours * 3600)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def business_time(ts, offset_hours: int = 3) -> Column:
    """Wall-clock time of a UTC instant (the instant shifted by the offset)."""
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(offset_hours))


def since_business_day(ts, day, offset_hours: int = 3) -> Column:
    """``business_date(ts) >= day`` written as a UTC bound on ``ts`` so it reaches the scan."""
    import datetime as _dt

    bound = _dt.datetime.combine(day, _dt.time()) - _dt.timedelta(hours=offset_hours)
    return _col(ts) >= F.lit(bound.strftime("%Y-%m-%d %H:%M:%S+00:00")).cast("timestamp")


def month_start(d) -> Column:
    """First day of the month of a date (a date, not a timestamp)."""
    return F.trunc(_col(d), "month")


def trimmed_or_null(c) -> Column:
    """Trim white space; an empty result becomes NULL."""
    t = F.trim(_col(c), F.lit(" \t\n\r\f\x0b"))
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)


def json_str(doc, path: str) -> Column:
    """String value at a JSON path, trimmed; empty, missing or JSON null give NULL.

    Invalid documents give NULL as well.
    """
    return trimmed_or_null(F.get_json_object(_col(doc), path))


def json_bool(doc, path: str) -> Column:
    """Boolean value at a JSON path; NULL when missing or not a boolean."""
    raw = F.get_json_object(_col(doc), path)
    return F.when(raw == F.lit("true"), F.lit(True)).when(raw == F.lit("false"), F.lit(False))


def first_industry(extra_fields="extra_fields") -> Column:
    """The first industry that a tenant names in its extra fields; NULL if it names none."""
    listed = F.from_json(F.get_json_object(_col(extra_fields), "$.industry"), "array<string>")
    return trimmed_or_null(F.get(listed, F.lit(0)))


def monthly_fee(daily_fee) -> Column:
    """Monthly equivalent of a daily charge: round(daily * 365 / 12), half up, as bigint."""
    return F.round(_col(daily_fee) * F.lit(365) / F.lit(12), 0).cast("bigint")


def safe_ratio(num, den) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def capped_rate(num, den) -> Column:
    """A funnel rate: 1 whenever num >= den (so 0/0 is 1), else num / den."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(n >= d, F.lit(1.0)).otherwise(F.try_divide(n, d))


def status_name(status) -> Column:
    """Display name of a status code."""
    pairs = []
    for code, name in STATUS_NAMES.items():
        pairs += [F.lit(code), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), _col(status))


def is_holiday(d) -> Column:
    """True from 31 Dec to 8 Jan (the New Year break)."""
    d = _col(d)
    return ((F.month(d) == 12) & (F.dayofmonth(d) == 31)) | ((F.month(d) == 1) & (F.dayofmonth(d) <= 8))
