"""Models that impute missing metadata. Each is trained and applied on Spark."""
