"""Exceptions raised by veilmart jobs."""


class VeilmartError(Exception):
    """Base class for job failures caused by invalid input rather than a bug."""


class InvalidOptionsError(VeilmartError, ValueError):
    """The options are invalid or not supported by the source."""


class EmptyInputError(VeilmartError, ValueError):
    """The input has no records to load."""


class MissingTableError(VeilmartError, FileNotFoundError):
    """A required input table does not exist."""


class LoadValidationError(VeilmartError):
    """Rows were not written because they violate the table's key or type constraints."""


class DataTestError(VeilmartError):
    """A data test on the staging model failed, which blocks reporting."""
