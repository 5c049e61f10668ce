"""Job exceptions with user-facing error messages."""


class JobError(Exception):
    """Base class for errors that abort a job."""


class MissingInputError(JobError):
    """A required input table or persisted stage output does not exist."""


class EmptyResultError(JobError):
    """No rows match, and the job requires at least one."""


class ModelError(JobError):
    """A scaler, class order or network is incompatible with the input data."""


class VerificationError(JobError):
    """Persisted or transformed data failed a validation check."""


def require_positive(**options: float) -> None:
    """Raise a ``ValueError`` naming the first option that is not positive."""
    for name, value in options.items():
        if not value > 0:
            raise ValueError(f"{name} must be above 0, not {value}")
