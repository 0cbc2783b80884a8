"""Text and token expressions for content features.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters a token split breaks at: space, tab, LF, CR, VT, FF
# (Java's ``\s`` without Unicode classes).
ASCII_SPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def metadata_text(genres="genres", director="director", actors="actors") -> Column:
    """genres, director and actors joined by single spaces; the title is left out.

    Fields must be non-null (see ``fill_metadata``) so that an empty field still
    contributes its separating space, as the token split expects.
    """
    return F.concat_ws(" ", F.col(genres), F.col(director), F.col(actors))


def whitespace_tokens(text: Column | str) -> Column:
    """Lower-case, then split at every ASCII whitespace character.

    Empty pieces are kept except trailing ones, and an empty text gives one
    empty token (the behaviour of a Java ``String.split``).  Pipes and
    punctuation stay inside tokens.
    """
    text = F.col(text) if isinstance(text, str) else text
    lowered = F.lower(text)
    trimmed = F.regexp_replace(lowered, ASCII_SPACE_CLASS + "+\\z", "")
    return (
        F.when(lowered == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, ASCII_SPACE_CLASS, -1))
    )


NO_GENRES = "(no genres listed)"


def field_values(col: str, prefix: str, split_pipes: bool) -> Column:
    """Per-field tokens: values trimmed, lower-cased, empties and the no-genre marker dropped."""
    raw = F.split(F.col(col), "\\|", -1) if split_pipes else F.array(F.col(col))
    cleaned = F.transform(
        raw,
        lambda v: F.lower(F.regexp_replace(v, "^" + ASCII_SPACE_CLASS + "+|" + ASCII_SPACE_CLASS + "+\\z", "")),
    )
    kept = F.filter(cleaned, lambda v: (v != F.lit("")) & (v != F.lit(NO_GENRES)))
    return F.transform(kept, lambda v: F.concat(F.lit(prefix), v))


def field_aware_tokens() -> Column:
    """Tokens made per field value, so genres and actor names no longer fuse.

    Genres and actors split at '|', the director is taken whole; every value
    is prefixed with its field ('g:', 'd:', 'a:').
    """
    return F.concat(
        field_values("genres", "g:", True),
        field_values("director", "d:", False),
        field_values("actors", "a:", True),
    )


def normalised_genres(col: str = "genres") -> Column:
    """Distinct genres of a pipe list: trimmed, lower-cased, empties and the marker dropped."""
    raw = F.split(F.coalesce(F.col(col), F.lit("")), "\\|", -1)
    cleaned = F.transform(
        raw, lambda v: F.lower(F.regexp_replace(v, "^" + ASCII_SPACE_CLASS + "+|" + ASCII_SPACE_CLASS + "+\\z", ""))
    )
    return F.array_distinct(F.filter(cleaned, lambda v: (v != F.lit("")) & (v != F.lit(NO_GENRES))))
