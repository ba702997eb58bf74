"""Exceptions that abort a job before it overwrites valid output with bad data."""


class RatebookError(Exception):
    """Base class for all exceptions raised by the library."""


class MissingFileError(RatebookError):
    """A file required for preparation is missing."""


class MissingColumnError(RatebookError):
    """An input is missing a column required for preparation."""


class EmptySelectionError(RatebookError):
    """No rows match the selected country and years."""


class DownloadError(RatebookError):
    """An archive could not be downloaded, even after retrying."""


class UnreadableTableError(RatebookError):
    """An existing table whose rows must be preserved cannot be read."""


class ConvergenceError(RatebookError):
    """An iterative fit did not converge."""
