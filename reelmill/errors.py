"""Exceptions raised during a run."""


class DataError(ValueError):
    """Rows violate a validation rule that the run is configured to enforce."""


class ConcurrentRunError(RuntimeError):
    """Another run took over the job or committed to the same table first."""


class EncoderMismatchError(ValueError):
    """The encoder used to write or search a collection differs from the one that built it."""


class UnusableVideo(Exception):
    """A video produces no points; the message gives the reason. Never fails the run."""
