"""Column-level helpers built from Spark's own functions (no Python UDFs)."""

from tenantflow.functions.columns import (
    capped_rate,
    first_industry,
    is_holiday,
    json_bool,
    json_str,
    business_date,
    business_time,
    monthly_fee,
    month_start,
    safe_ratio,
    since_business_day,
    status_name,
    trimmed_or_null,
)

__all__ = [
    "capped_rate", "first_industry", "is_holiday", "json_bool", "json_str", "business_date", "business_time", "monthly_fee",
    "month_start", "safe_ratio", "since_business_day", "status_name", "trimmed_or_null",
]
