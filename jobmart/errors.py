"""Exceptions that abort a job. None of them leaves a table partially updated."""


class JobmartError(Exception):
    """Base class for job failures that the user can fix."""


class MissingInputError(JobmartError):
    """An input file or table does not exist."""


class ConfigurationError(JobmartError):
    """A required setting is missing or invalid."""


class IntegrityError(JobmartError):
    """Data violates a constraint of the target table and was not published."""
