"""orderlens: retail order analytics on Spark.

Monthly revenue and growth, product and category rankings, customer value
tiers, RFM segmentation, data-quality checks, and the jobs that load,
validate and append order data, all as Spark DataFrame plans.
"""

from orderlens.sources.tables import OrderTables, read_tables

# Version of the output layout; default output folders include it, so a
# change of layout never resumes from output written by an older one.
__version__ = "0.6.0"

__all__ = ["OrderTables", "read_tables"]
