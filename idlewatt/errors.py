"""Exceptions that callers are expected to handle."""


class IdlewattError(Exception):
    """Base class for all errors that the library raises explicitly."""


class ConfigurationError(IdlewattError, ValueError):
    """A setting is missing or invalid."""


class InvalidRequestError(IdlewattError, ValueError):
    """A filter, pagination or preview parameter is malformed or out of range."""


class MissingColumnsError(IdlewattError, ValueError):
    """A table is missing required columns."""


class DuplicateKeyError(IdlewattError, ValueError):
    """A table that requires unique keys contains duplicates."""


class TableNotFoundError(IdlewattError, FileNotFoundError):
    """No table exists at the expected path."""


class ConcurrentWriteError(IdlewattError, RuntimeError):
    """Another writer committed first, so this write was based on stale data."""


class AccessDeniedError(IdlewattError, PermissionError):
    """The feed rejected the API key."""


class IncompleteFeedError(IdlewattError, RuntimeError):
    """A feed is incomplete because a page failed or is missing."""
