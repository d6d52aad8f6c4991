"""Land-cover classification jobs."""
