"""Trade structure and trend analytics. Duplicate rows are included; null amounts count as 0."""
