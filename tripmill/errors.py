"""Custom exceptions raised by jobs."""


class TripmillError(Exception):
    """Base class for all of the library's custom exceptions."""


class ConfigurationError(TripmillError):
    """A required session setting is missing or invalid."""


class InvalidDateError(TripmillError, ValueError):
    """A run date or date range is invalid."""


class MissingInputError(TripmillError, FileNotFoundError):
    """An input file or table is missing or empty."""


class SchemaError(TripmillError, ValueError):
    """The data does not match the schema that a job or table requires."""


class DuplicateKeyError(TripmillError, ValueError):
    """An update contains duplicate keys, so the merge would be ambiguous."""


class UnsafeFileNameError(TripmillError, ValueError):
    """A file name does not resolve to a safe, unique path."""


class PublishError(TripmillError):
    """The SQL store did not receive exactly the rows that were sent."""


class LoadInterrupted(TripmillError):
    """A job was interrupted between steps; rerun it to resume."""
