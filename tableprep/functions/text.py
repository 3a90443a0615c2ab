"""Expressions for detecting and removing disallowed characters.

Allowed characters are specified as the body of a Java regex character class (``[...]``).
"""

import string

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

from tableprep.functions.sql import Sql, literal, matches

# Enumerated on purpose. Java uses a lookup table for listed characters but tests ranges such as a-z
# through a chain of predicates, which is over ten times slower on a busy executor.
ASCII_LETTERS_AND_SPACE = string.ascii_letters + " "

# Letters, combining marks and decimal digits of any script, and the ASCII space.
ANY_LETTERS_DIGITS_AND_SPACE = r"\p{L}\p{M}\p{Nd} "

_COUNT_PATTERN = r"\A\d{1,18}\z"


def validate_allowed_characters(allowed_chars: str) -> None:
    """Reject a set of kept characters now that would otherwise fail in the middle of a job."""
    if allowed_chars == ASCII_LETTERS_AND_SPACE:
        return
    try:
        SparkSession.active()._jvm.java.util.regex.Pattern.compile(
            f"[^{allowed_chars}]"
        )
    except IllegalArgumentException as error:
        raise ValueError(
            f"the kept characters {allowed_chars!r} are not a valid set: {error}"
        ) from None


def has_disallowed_characters(
    text: Sql, allowed_chars: str = ASCII_LETTERS_AND_SPACE
) -> Sql:
    """Return whether the text contains a disallowed character, or null for null input."""
    validate_allowed_characters(allowed_chars)
    return matches(text, f"[^{allowed_chars}]")


def strip(text: Sql, allowed_chars: str = ASCII_LETTERS_AND_SPACE) -> Sql:
    """Remove all disallowed characters without trimming, substituting or changing case."""
    validate_allowed_characters(allowed_chars)
    return _remove_matches(text, f"[^{allowed_chars}]+")


def parse_count(text: Sql) -> Sql:
    """Parse a non-negative integer, ignoring double quotes, commas and spaces.

    Anything else, such as ``12k``, a sign or a decimal point, is ambiguous and returns null.
    """
    digits = _remove_matches(text, '[", ]')
    return f"if({matches(digits, _COUNT_PATTERN)}, try_cast({digits} AS bigint), NULL)"


def _remove_matches(text: Sql, pattern: str) -> Sql:
    return f"regexp_replace({text}, {literal(pattern)}, '')"
