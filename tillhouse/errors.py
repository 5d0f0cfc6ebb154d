"""Exceptions for expected job failures."""


class TillhouseError(Exception):
    """Base class for all errors raised by this library."""


class ConcurrentWrite(TillhouseError):
    """Another job committed to the table between this job's read and write."""


class SchemaConflict(TillhouseError):
    """Incoming rows would change a column's data type."""


class UnknownSnapshot(TillhouseError):
    """The snapshot does not exist or has expired."""


class UnknownReport(TillhouseError):
    """The folder contains no published report with the given name."""


class RunStopped(TillhouseError):
    """The run was aborted because of bad data. ``status`` reports the outcome to the caller."""

    status = "STOPPED"


class FilesRejected(RunStopped):
    """At least one incoming file failed validation."""

    status = "FILES_REJECTED"


class LoadFailed(RunStopped):
    """At least one file could not be loaded."""

    status = "LOAD_FAILED"


class GateFailed(RunStopped):
    """The run failed the quality gate."""

    status = "GATE_FAILED"


class SummariesMissing(GateFailed):
    """A source in the run has no data quality summary."""


class ThresholdsExceeded(GateFailed):
    """A source in the run is empty or exceeds a rule's failure threshold."""


class StarValidationFailed(RunStopped):
    """The star schema failed a post-load assertion."""

    status = "ASSERTION_FAILED"
