"""Exceptions raised by the library."""


class ConfigurationError(ValueError):
    """A setting is unknown or inconsistent. Raised before any data is read."""


class DataError(ValueError):
    """The input data violates an assumption and the job cannot recover."""


class NotFittedError(RuntimeError):
    """A model was used for scoring or ranking, or saved, before being fitted."""
