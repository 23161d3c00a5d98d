"""Reports don't depend on the time zone of the driver process."""

import os
import subprocess
import sys

SCRIPT = """
import os, sys
from pyspark.sql import SparkSession
from chatlens.plans import approx, listings, reports
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").getOrCreate())
data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
import datetime as dt
rows = [reports.channel_totals(spark, data).collect(),
        reports.channel_totals(spark, data, as_of=dt.datetime(2026, 3, 14, 20)).collect(),
        approx.emote_usage_forecast(spark, data, min_uses=1).selectExpr("channel", "string(window_end)", "free_forecast").collect(),
        listings.active_channels(spark, data).collect(),
        listings.active_channels(spark, data, snapshot_at=dt.datetime(2026, 3, 14, 20)).collect(),
        listings.top_videos(spark, data, dt.datetime(2026, 3, 14), period="week", offset=0).collect()]
assert all(rows)
print("ROWS", [sorted(map(tuple, r)) for r in rows])
"""


def rows_under(zone: str) -> str:
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", SCRIPT], cwd=root, env=os.environ | {"TZ": zone},
                          capture_output=True, text=True, timeout=600)
    return done.stdout[done.stdout.index("ROWS"):]


def test_results_are_the_same_in_every_zone():
    expected = rows_under("UTC")
    assert expected.count("#") > 3
    assert rows_under("Asia/Tokyo") == expected
    assert rows_under("America/Los_Angeles") == expected
