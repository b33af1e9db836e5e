"""souq: Spark jobs for an online shop's back office.

Cash reconciliation per branch and courier, customer identity resolution
across inconsistent phone formats, customer histories and loyalty reports,
catalog and cart maintenance, order-change application, legacy document
migration and data-quality audits, written as DataFrame and Structured
Streaming jobs over table snapshots.
"""

__version__ = "0.1.0"
