"""Data sources and sinks: explicit schemas, Parquet, JSON, CSV uploads, JDBC and the versioned store."""
