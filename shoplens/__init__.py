"""shoplens: e-commerce event analytics on Spark.

Batch and Structured Streaming jobs over shop event logs: trending items and
pages, page views and unique visitors, marketing funnels, ad click caps,
login-failure alerts, order payment timeouts and payment/receipt
reconciliation.  Every job is a function from DataFrames to DataFrames built
from Spark's own operators, so Catalyst plans, prunes and distributes it.
"""

from shoplens.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
