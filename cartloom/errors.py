"""Exceptions that callers are expected to handle."""


class CartloomError(Exception):
    """Base class for all cartloom exceptions."""


class BadInput(CartloomError):
    """The input data is invalid, e.g. strict staging encountered an unreadable file."""


class BuildFailedError(CartloomError):
    """Some tables could not be written; ``statuses`` maps each table to its build status."""

    def __init__(self, statuses: dict[str, str], cause: Exception | None = None):
        summary = ", ".join(f"{table}: {status}" for table, status in statuses.items())
        super().__init__(
            f"{cause} ({summary})" if isinstance(cause, BadInput) else summary
        )
        self.statuses = statuses


class ChecksFailed(CartloomError):
    """Data tests or prediction validation failed."""


class NotStored(CartloomError):
    """The requested table or model has not been written yet."""
