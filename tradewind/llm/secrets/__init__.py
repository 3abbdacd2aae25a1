"""Credential detection and redaction using a trigram index."""
