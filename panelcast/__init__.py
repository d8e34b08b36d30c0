"""panelcast: price-panel analytics and forecasting on Spark.

Every operator takes and returns Spark DataFrames keyed by series (``ticker``)
and processes all series at once; a single series is just the one-key case.
"""

__version__ = "0.1.0"
