"""Time-tracking analytics on Spark: reports, listings, replays and streams over work sessions."""

__version__ = "0.1.0"
