"""Default parameters that change results.

The values mirror the defaults of the streaming engine this library serves:
a 15 second watermark, 1 minute candles, a 5 minute / 1 minute anomaly window
with a z-score threshold of 3.0 and at least 20 trades.
"""

from __future__ import annotations

from dataclasses import dataclass

# Largest epoch-millisecond value accepted as a trade time: 9999-12-31T23:59:59.999Z.
MAX_TRADE_TS_MS = 253402300799999

# Metric name written by the anomaly detector.
ANOMALY_METRIC = "max_trade_notional"


@dataclass(frozen=True)
class Settings:
    watermark_delay: str = "15 seconds"
    candle_window: str = "1 minute"
    candle_slide: str = "1 minute"
    anomaly_window: str = "5 minutes"
    anomaly_slide: str = "1 minute"
    zscore_threshold: float = 3.0
    min_trades: int = 20
    trigger_interval: str = "5 seconds"
    max_records_per_trigger: int = 5000
    trigger_partitions: int = 4
    trade_topic: str = "market.trades.v1"
    dead_letter_topic: str = "market.trades.dlq"


DEFAULTS = Settings()
