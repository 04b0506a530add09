"""Custom exceptions raised by the library."""


class SchemaError(ValueError):
    """An input table is missing, lacks a required column, or has a column with an incompatible type."""


class DataCheckError(ValueError):
    """The data cannot support the requested estimate.

    This is the only error that multi-campaign jobs catch and report as a ``FAILED`` row.
    """


class SizeLimitError(RuntimeError):
    """A table that must fit in one process is too large. This is not a campaign failure, so jobs always propagate it."""
