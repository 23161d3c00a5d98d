"""Short-horizon forecasts of per-channel emote use from rollup history.

For each large channel, the free and paid series of its recent windows (gaps
filled with zeros, since a window without rows had no emotes) are smoothed
with Holt's linear method, and the level plus trend is projected over the next
windows. One group is one channel's recent history, bounded by the history
length divided by the window width, so no group grows with the chat volume.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.session import as_utc

FORECAST_SCHEMA = ("channel STRING, window_end TIMESTAMP, step INT, "
                   "free_forecast DOUBLE, paid_forecast DOUBLE")


def forecast_channels(counts: DataFrame, channels: DataFrame, as_of: dt.datetime,
                      history_minutes: int = 60, steps: int = 5,
                      window_seconds: int = 12) -> DataFrame:
    """Forecast free and paid uses of ``channels`` for ``steps`` windows after ``as_of``."""
    as_of = as_utc(as_of)
    start = as_of - dt.timedelta(minutes=history_minutes)
    hist = (counts.where((F.col("window_end") > F.lit(start)) & (F.col("window_end") <= F.lit(as_of)))
            .join(channels.select("channel"), "channel", "left_semi")
            .select("channel", "window_end", "global_emotes", "subscriber_emotes"))
    n_windows = int(history_minutes * 60 // window_seconds)
    end = pd.Timestamp(as_of).tz_localize(None)

    # Defined inside the closure so that it ships to Python workers by value.
    def holt(values: np.ndarray, alpha: float = 0.5, beta: float = 0.2) -> np.ndarray:
        """Holt's linear exponential smoothing: 1..steps ahead, floored at 0."""
        if len(values) == 0:
            return np.zeros(steps)
        level, trend = float(values[0]), 0.0
        for y in values[1:]:
            prev = level
            level = alpha * float(y) + (1 - alpha) * (level + trend)
            trend = beta * (level - prev) + (1 - beta) * trend
        return np.maximum(level + trend * np.arange(1, steps + 1), 0.0)

    def per_channel(pdf: pd.DataFrame) -> pd.DataFrame:
        grid = pd.date_range(end=end, periods=n_windows, freq=f"{window_seconds}s")
        s = (pdf.assign(window_end=pd.to_datetime(pdf["window_end"]))
             .set_index("window_end")[["global_emotes", "subscriber_emotes"]]
             .reindex(grid, fill_value=0))
        free = holt(s["global_emotes"].to_numpy())
        paid = holt(s["subscriber_emotes"].to_numpy())
        ahead = [end + pd.Timedelta(seconds=window_seconds * (i + 1)) for i in range(steps)]
        return pd.DataFrame({"channel": pdf["channel"].iloc[0], "window_end": ahead,
                             "step": np.arange(1, steps + 1, dtype="int32"),
                             "free_forecast": free, "paid_forecast": paid})

    return hist.groupBy("channel").applyInPandas(per_channel, FORECAST_SCHEMA)
