"""Exceptions that fail a job before it writes incorrect results."""


class MeteosparkError(Exception):
    """Base class for meteospark errors."""


class MissingInputError(MeteosparkError, FileNotFoundError):
    """A required table, file or saved model does not exist."""


class SchemaError(MeteosparkError, ValueError):
    """An input is missing required columns."""


class DataQualityError(MeteosparkError, ValueError):
    """An input has the expected columns but fails a data quality check."""


class UnmanagedOutputDirError(MeteosparkError, FileExistsError):
    """The output directory contains files that were not written by a job and could be overwritten."""


class ConfigurationError(MeteosparkError, RuntimeError):
    """The Spark session is missing a required setting."""


class ChangedInputError(MeteosparkError, RuntimeError):
    """Previously ingested files were modified or deleted, so the stream cannot identify new rows."""


class ConvergenceError(MeteosparkError, ArithmeticError):
    """An iterative fit did not converge within its tolerance."""
