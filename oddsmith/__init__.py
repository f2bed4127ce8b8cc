"""Credit-risk scorecards on Spark: clean, bin, encode, select, rebalance, train, score and monitor.

Throughout the library, the loan outcome label is the integer column ``is_bad``: 1 for bad, 0 for good.
"""

__version__ = "0.1.0"
