"""Exceptions that the caller can act on."""


class SigsieveError(Exception):
    """Base class for all errors explicitly raised by this package."""


class MissingClassError(SigsieveError, ValueError):
    """The data has only one class (signal or background), so models cannot be trained or ranked."""


class IncompleteModelError(SigsieveError):
    """A saved model does not exist or is missing its weights, trees or scaling parameters."""


class TooLargeError(SigsieveError):
    """Data that must be handled by a single process exceeds the size limit."""


class UnfinishedStageError(SigsieveError):
    """A stage depends on the output of an upstream stage that did not complete."""


class NoSharedFolderError(SigsieveError):
    """No shared directory writable by all executors is configured for the cluster."""


class OccupiedPathError(SigsieveError):
    """Writing to an output path would overwrite data that is not from a previous run."""


class InvalidOptionError(SigsieveError, ValueError):
    """An option has an invalid value for the job."""
