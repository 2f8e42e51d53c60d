"""Library exceptions, which report failures with a clear message instead of a Spark stack trace."""


class ForumLensError(Exception):
    """Base class for all errors that the library raises explicitly."""


class ConfigurationError(ForumLensError, ValueError):
    """An argument or session setting is invalid."""


class MissingInputError(ForumLensError, FileNotFoundError):
    """An input path does not exist or contains no data files."""


class MissingModelError(ForumLensError, FileNotFoundError):
    """A saved model or a text encoder is not available."""


class MissingColumnError(ForumLensError, ValueError):
    """A table is missing a required column."""


class ColumnTypeError(ForumLensError, TypeError):
    """A batch contains values that are incompatible with a stored column, even after type widening."""


class EmptyInputError(ForumLensError, ValueError):
    """There are no posts to train on."""


class EmptyVocabularyError(ForumLensError, ValueError):
    """No terms remain after applying the frequency thresholds."""

    def __init__(
        self,
        message: str = "No term is left after pruning; use more posts or looser limits.",
    ):
        super().__init__(message)


class MissingKeyError(ForumLensError, ValueError):
    """A required key is null."""


class DuplicateKeyError(ForumLensError, ValueError):
    """A key that must be unique occurs more than once."""


class NotConvergedError(ForumLensError, RuntimeError):
    """An algorithm hit its iteration limit before converging to the requested tolerance."""
