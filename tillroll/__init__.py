"""tillroll: retail payment analytics on Spark DataFrames.

The library audits and cleans a retailer's payment feed, then computes revenue
and refund reports by channel, payment method, month, store and product, RFM
customer segments, lifetime value, churn risk, cohort retention, logistics
checks and the tables behind a sales dashboard.

Layout:

* ``sources``   - declared table schemas, readers, writers, views, merges.
* ``functions`` - shared column expressions (label cleaning, payment
  eligibility, month keys, exact rounded ratios) and distributed ranking.
* ``operators`` - the analyses, each a ``DataFrame -> DataFrame`` function.
* ``plans``     - jobs that read a data folder and run one analysis or a
  multi-step pipeline (ingest, merge, dashboard refresh).
* ``streaming`` - Structured Streaming ingest and the live revenue monitor.
"""

__version__ = "0.1.0"
