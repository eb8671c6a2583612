"""Event analytics for a feed-and-messenger app on Spark: daily slices, KPI reports and experiment analysis."""

__version__ = "0.1.0"
