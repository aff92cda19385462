"""candlewick: market-trade analytics on Spark.

Normalizes raw exchange messages into one trade schema, sets aside bad
records, removes duplicates, builds OHLCV/VWAP candles and z-score anomalies
over event-time windows, stores results with replay-safe upserts and a change
feed, and answers latest-price, history and monitoring queries.  Everything is
expressed with built-in DataFrame and Structured Streaming operations so that
Catalyst plans it and the work spreads across a cluster.
"""

__version__ = "0.1.0"
