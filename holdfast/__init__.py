"""holdfast: order fulfilment on Spark.

Orders reserve customer funds and product stock, the two replies are paired
within a time window into an outcome, and outcomes settle the balances.  The
package expresses every step as DataFrame jobs (batch) and Structured
Streaming queries over the same rules.

Layout
------
``schemas``     fixed record layouts of logs, replies and accounts
``functions``   column expressions (routing, outcome decision, codecs, time)
``operators``   DataFrame-in, DataFrame-out building blocks
``sources``     reading, writing and converting logs and account tables
``plans``       jobs over a folder of tables, one per reported query
``streaming``   Structured Streaming versions of the jobs
"""

__all__ = ["schemas"]
