"""Music recommendation jobs."""
