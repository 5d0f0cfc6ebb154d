"""String normalization and validation for source data."""

from collections.abc import Sequence

from tillhouse.functions.sql import literal, literals

# The characters with Unicode's White_Space property. Spark's built-in ``trim`` removes plain spaces only.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Valid email format, applied after trimming and lowercasing.
EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}$"


def trimmed(text: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def upper_trimmed(text: str) -> str:
    """Trim and uppercase a string, for comparing codes such as regions and payment methods."""
    return f"upper({trimmed(text)})"


def lower_trimmed(text: str) -> str:
    """Trim and lowercase a string, for comparing column names and email addresses."""
    return f"lower({trimmed(text)})"


def is_not_blank(text: str) -> str:
    """Check whether a string contains a non-whitespace character. Never evaluates to null.

    Nearly all values start with a visible ASCII character, so two comparisons provide a fast path that skips trimming.
    """
    return f"({text} IS NOT NULL AND ({text} >= '!' AND {text} < '~' OR {trimmed(text)} <> ''))"


def is_blank(text: str) -> str:
    """Check whether a string is null, empty or only whitespace. Never evaluates to null."""
    return f"(NOT {is_not_blank(text)})"


def is_one_of(text: str, codes: Sequence[str]) -> str:
    """Check membership in the uppercase ``codes``, ignoring case and padding. Never evaluates to null."""
    return f"coalesce({text} IN ({literals(codes)}) OR {upper_trimmed(text)} IN ({literals(codes)}), FALSE)"


def is_email(text: str) -> str:
    """Check for a well-formed email address, ignoring case and padding. Never evaluates to null."""
    return f"coalesce({lower_trimmed(text)} RLIKE {literal(EMAIL_PATTERN)}, FALSE)"
