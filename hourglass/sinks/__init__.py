"""Writers: partitioned Parquet, JSON lines, rejected-row side outputs."""
