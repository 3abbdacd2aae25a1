"""Document and URL filters for quality, toxicity and host reputation."""
