"""Incident and service-level analytics on PySpark.

Service desks upload monthly reports of closed, backlog and raised incidents. This package loads
them into an incident table and a daily rollup, serves dashboard queries from those tables, and
reports on service levels, backlog and the data quality of the uploads.
"""

__version__ = "0.2.0"
