"""Bronze, silver and gold data jobs for a video subscription service, on Apache Spark."""
