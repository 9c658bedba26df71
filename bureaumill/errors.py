"""Exceptions that callers can handle."""


class RequestError(ValueError):
    """Raised for an invalid job request, such as month 13 or an unknown table."""


class ConflictError(RuntimeError):
    """Raised on a conflict with a concurrent job. No part of the rejected write is visible."""
