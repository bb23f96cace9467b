"""Errors that an operator can act on; the CLI reports them without a traceback."""


class ClaimlakeError(Exception):
    """Base class for all errors explicitly raised by this library."""


class MissingInputError(ClaimlakeError):
    """A required file, table or version is missing or empty."""


class CorruptInputError(ClaimlakeError):
    """An input file is corrupt and cannot be read reliably."""


class GateFailed(ClaimlakeError):
    """A blocking data quality check failed; `offenders` is the number of violations."""

    def __init__(self, message: str, violation_count: int):
        super().__init__(message)
        self.offenders = violation_count


class OutsideRetentionError(ClaimlakeError):
    """The requested timestamp is in the future or older than the retention period."""


class ConcurrentRunError(ClaimlakeError):
    """Another run holds the warehouse or has changed the table first."""


class NameConflictError(ClaimlakeError):
    """A catalog name or output directory is already in use."""


class ConfirmationRequiredError(ClaimlakeError):
    """A destructive operation was requested without explicit confirmation."""
