"""tillroll: order analytics for a multi-store restaurant chain on Spark.

Reports, order-pipeline steps, integrity checks, delete rules, dataset
generation, loading and streaming ingestion for seven order tables, all as
DataFrame jobs.
"""

__version__ = "0.1.0"
