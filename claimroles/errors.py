"""User-facing errors that an operator can resolve without a stack trace."""

from pyspark.sql import DataFrame


class MigrationError(Exception):
    """Base class; the CLI prints the message and exits with a non-zero status."""


class SchemaError(MigrationError):
    """A table is missing, or its columns or types do not match the declared schema."""


class SettingError(MigrationError):
    """A parameter or Spark setting is missing or has an unknown value."""


class ConcurrentWriteError(MigrationError):
    """Another job published to the same folder while this one was writing."""


class ReconciliationError(MigrationError):
    """A job's output does not reconcile with its input, so it was not published."""


class DuplicateKeysError(MigrationError):
    """Cases have multiple exposure rows where the load expects one; ``keys`` lists them all."""

    def __init__(self, message: str, keys: DataFrame):
        super().__init__(message)
        self.keys = keys
