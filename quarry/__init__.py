"""quarry: Spark DataFrame jobs for three kinds of data work.

* Ads reporting: flatten nested ad-auction requests into four hourly summary
  tables and keep them current as late data arrives.
* Policy migration: clean, sequence, validate and reconcile insurance policy
  transactions, planning lifecycle commands and a 30-column report.
* Regression checks: pair recorded responses of two deployments for each stored
  request and report line-level differences.

Every operator takes and returns DataFrames built from Spark SQL expressions,
so Catalyst can prune, push down and pipeline the work.
"""

__version__ = "0.1.0"
