"""Job defaults. Timestamps are fixed to make runs reproducible; production callers pass their own."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from orderpulse.functions.polygons import Box
from orderpulse.storage import scratch

DEFAULT_NOW = datetime(2025, 3, 15, 14, 30, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2025, 3, 15, tzinfo=UTC)
FORECAST_CUTOFF = datetime(2025, 3, 14, 12, tzinfo=UTC)

# Area that the dashboard monitors for delays, as WKT with lon lat pairs.
DELAY_AREA = """POLYGON((
    77.6110752789269 12.967434625129457, 77.61949358844464 12.972227849153782,
    77.62067778131079 12.966846580403327, 77.61861133323839 12.96537193573893,
    77.61507457042217 12.965872682158846, 77.6110752789269 12.967434625129457))"""

# Service area bounding box: 0.25 degrees in each direction from latitude 12.978, longitude 77.594.
CITY_BOUNDS = Box(west=77.344, south=12.728, east=77.844, north=13.228)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new directory in the cluster's shared scratch storage."""
    return output_dir or scratch.create_scratch_folder(spark, "job")
