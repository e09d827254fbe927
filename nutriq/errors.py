"""Exceptions for failed job preconditions, as distinct from unexpected crashes."""


class PreconditionError(ValueError):
    """An argument or input violates a job's preconditions."""


class NotFoundError(PreconditionError):
    """A required export, table, run or set of predictions does not exist."""


class NoModel(NotFoundError):
    """No suitable training run exists, or its model or scaler is missing."""


class NoRows(PreconditionError):
    """The input contains no usable rows."""


class AlreadySavedError(PreconditionError):
    """The run already has predictions; a run can be saved only once."""
