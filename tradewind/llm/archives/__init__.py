"""Web archives: the legacy ARC format, WARC, and ARC-to-WARC conversion."""
