"""Exceptions raised when a job's input is missing or invalid."""

from collections.abc import Iterable


class RiskloomError(Exception):
    """Base class for input errors raised by this package."""


class MissingColumnsError(RiskloomError, ValueError):
    """A table or file is missing required columns."""

    def __init__(self, columns: Iterable[str], source: str = "the input"):
        self.columns = sorted(columns)
        super().__init__(f"{source} lacks required columns: {', '.join(self.columns)}")


class NotTrainableError(RiskloomError, ValueError):
    """The training data has a single class, or an all-null feature that cannot be imputed."""


class ModelNotFoundError(RiskloomError, LookupError):
    """The model store has no such run, or no version in the requested stage."""


class DataNotFoundError(RiskloomError, FileNotFoundError):
    """A path contains no data files, or an output directory has no fully written version."""
