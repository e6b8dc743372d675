"""Exceptions that fail a job. Errors in individual input files are reported as data instead."""


class RollbookError(Exception):
    """Base class for Rollbook exceptions."""


class MissingInputError(RollbookError):
    """A required folder, snapshot or table is missing or incomplete."""


class CorruptInputError(RollbookError):
    """A snapshot's part files no longer match those it was published with."""


class OutputExistsError(RollbookError):
    """The job would overwrite published output."""


class RowCountError(RollbookError):
    """The output row count does not match the input row count."""
