"""Sources and sinks: the JSON feeds, their Parquet archives and stored tables."""
