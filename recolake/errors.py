"""User-actionable exceptions caused by data or configuration problems."""


class RecolakeError(RuntimeError):
    """Base class for errors that prevent a job from running as requested."""


class MissingTableError(RecolakeError):
    """An input is missing, or a table has no committed write yet."""


class ConcurrentWriteError(RecolakeError):
    """Another writer modified a table after this job read it. The job is safe to retry."""


class InvalidVectorError(RecolakeError):
    """A query vector matches neither of the index's vector spaces."""


class InvalidSettingsError(RecolakeError):
    """A session setting is missing, unknown or malformed."""


class NoActiveUsersError(RecolakeError):
    """No user has rated enough movies to get hybrid recommendations."""


class NoRecommendationsError(RecolakeError):
    """The hybrid recommendations table is empty."""
