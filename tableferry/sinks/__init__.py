"""Data sinks: staging areas, versioned Parquet targets, the cloud warehouse and the run log."""
