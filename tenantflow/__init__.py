"""tenantflow: subscription and loyalty analytics on Spark DataFrames.

The package turns the raw tables of a B2B loyalty platform (tenants, status and
settings histories, billing, members, purchases, mailings and back-office audit)
into daily ledgers, launch and conversion metrics, fee bridges, campaign results
and product-usage reports. Every report is a function returning a DataFrame;
reusable building blocks live in ``tenantflow.operators`` and column helpers in
``tenantflow.functions``.
"""

from tenantflow.config import ReportConfig

__all__ = ["ReportConfig"]
