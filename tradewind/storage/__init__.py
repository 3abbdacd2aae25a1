"""Storage layer: Parquet-backed catalog tables and scratch space on shared storage."""
