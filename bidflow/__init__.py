"""bidflow: batch and streaming analytics of hourly motel price bids on Spark.

Reads bid, exchange-rate and motel data; counts provider errors; cleans,
reshapes and converts USD prices to EUR at each hour's rate with exact
half-even rounding; enriches bids with motel names; and writes the results.
Every step is a DataFrame operation built on Spark's own functions.
"""

__version__ = "0.1.0"
