"""Data quality checks for files, source rows and the fact table. None modifies the fact table."""
