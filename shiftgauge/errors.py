"""Errors that stop a job instead of letting it publish a misleading result."""


class JobError(ValueError):
    """A job cannot proceed with the given inputs or options."""


class SchemaError(JobError):
    """An input is missing or does not match its declared schema."""


class DuplicateKeyError(JobError):
    """A table contains duplicate values for a key that must be unique."""


class NotIdentifiedError(JobError):
    """A model's coefficients cannot be identified from the data. The message gives the reason."""

    def __str__(self) -> str:
        return f"the model is not identified: {super().__str__()}"


class NotConvergedError(JobError):
    """An iterative fit reached its iteration limit before converging."""
