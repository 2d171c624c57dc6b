"""Exceptions that callers are expected to handle."""


class LakeloomError(Exception):
    """Base class for all errors explicitly raised by this library."""


class MissingInputError(LakeloomError):
    """A required table, folder or column is missing."""


class StorageError(LakeloomError):
    """A write was rejected or did not store the expected data."""


class ModelError(LakeloomError):
    """A request or definition is invalid for the metric or entity model."""


class StageError(LakeloomError):
    """A build stage failed or timed out; downstream stages did not start."""

    def __init__(self, stage: str, reason: str):
        super().__init__(f"The {stage} stage {reason}")
        self.stage = stage
