"""Exceptions that callers can handle."""


class VoltledgerError(Exception):
    """Base class for all errors that the library raises explicitly."""


class UnknownSite(VoltledgerError, LookupError):
    """The requested site has no sessions."""


class InvalidRequest(VoltledgerError, ValueError):
    """A date range, page size or cursor is invalid."""


class NothingCommitted(VoltledgerError, LookupError):
    """A table folder was read before any job committed a version to it."""


class ConcurrentRun(VoltledgerError):
    """Another run is working on the same folder."""


class JobFailed(VoltledgerError):
    """A job ran to completion, but its outcome must block downstream jobs."""
