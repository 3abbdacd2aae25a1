"""Errors that callers are expected to handle."""


class InputValidationError(ValueError):
    """Raised when input violates a constraint of its target table. Nothing is written."""
