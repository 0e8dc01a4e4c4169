"""Exceptions raised by tablehaul."""


class HaulError(Exception):
    """Base class for all tablehaul errors."""


class InvalidRequest(HaulError, ValueError):
    """A request or definition is invalid. Raised before any data is transferred."""


class NotFound(HaulError, LookupError):
    """A database, schema, table or leaf partition does not exist."""


class LoadFailed(HaulError):
    """The load was not committed; the destination is unchanged."""


class WriteConflict(HaulError):
    """The table was modified by a concurrent writer."""
