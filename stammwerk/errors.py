"""Exceptions for problems that the caller can fix."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class StammwerkError(Exception):
    """Base class for this library's exceptions."""


class SettingsError(StammwerkError):
    """A parameter or setting is missing or invalid."""


class MissingInputError(StammwerkError):
    """A required database, table or upstream output does not exist."""


class MissingColumnError(StammwerkError):
    """A table is missing a required column."""


class NameCollisionError(StammwerkError):
    """Two source tables would be stored under the same name."""


class BrokenReferenceError(StammwerkError):
    """Load files reference a record that is not part of the same load."""


class ConcurrentUpdateError(StammwerkError):
    """Another run published to the same target while this one was updating it."""


# Exceptions that reading or writing a single table can raise. Multi-table jobs record these and continue.
TABLE_FAILURES = (MissingInputError, PySparkException, Py4JJavaError)


def describe_failure(error: Exception) -> str:
    """Return the first line of a table failure's message, without the JVM stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
