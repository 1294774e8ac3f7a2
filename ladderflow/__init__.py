"""ladderflow: fund-flow analytics for target-maturity bond ETFs on Apache Spark.

The package turns landed market listings and price histories into a fund
master and daily observations, derives net creations and redemptions with
price moves removed, and reports them by fund, maturity bucket and date.
Every public function takes and returns Spark DataFrames; only the jobs in
``ladderflow.plans.jobs`` and ``ladderflow.streaming`` write tables.
"""

from ladderflow.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
