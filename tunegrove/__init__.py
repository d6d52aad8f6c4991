"""Music recommendation and land-cover classification as Spark jobs."""

__version__ = "0.1.0"
