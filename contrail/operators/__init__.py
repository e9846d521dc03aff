"""DataFrame operators: cleaning and dedup, Gold aggregation and scoring, quality
checks, quality-log analysis and reports. None of them triggers a Spark action."""
