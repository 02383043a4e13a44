"""Funnel analytics on Spark.

Five delivered feeds (users, sessions, events, signup attempts, purchases) are
loaded into raw tables, cleaned into a staging layer and aggregated into marts,
KPI tables and segment reports for a visitor -> signup -> activation -> purchase
funnel. Every operator is a DataFrame -> DataFrame transformation built from
Spark's own expressions; only the jobs in :mod:`funnelry.plans` run actions and
write tables.
"""

__version__ = "0.1.0"
