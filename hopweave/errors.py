"""Exception types raised by Hopweave."""


class HopweaveError(Exception):
    """Base class for Hopweave errors."""


class OutputExistsError(HopweaveError):
    """The output directory exists and the caller did not ask to replace it."""


class MalformedInputError(HopweaveError):
    """A job in strict mode read a line that does not match the expected format."""


class StaleStageError(HopweaveError):
    """Stored intermediate data was built from different input or with different parameters."""


class ConvergenceError(HopweaveError):
    """An iterative solver hit its iteration limit before reaching the requested tolerance."""
