"""Validate contact fields and normalise them for matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    trim,
    when,
)

# The accepted email format: a plain local part, an at sign, then any non-empty domain.
EMAIL_PATTERN = "^[A-Za-z0-9+_.-]+@(.+)$"

# Email verification states.
PENDING = "pending"
VERIFIED = "verified"
FAILED = "failed"


def is_valid_email(email: Column) -> Column:
    """Check whether an email matches the accepted format; return null for null input."""
    return email.rlike(EMAIL_PATTERN)


def normalise_email(email: Column) -> Column:
    """Trim and lowercase an email; return null if the result is empty."""
    return nullif(lower(trim(email)), lit(""))


def normalise_phone(phone: Column) -> Column:
    """Strip non-digits from a phone number; return null if it has no non-zero digit."""
    return when(phone.rlike("[1-9]"), regexp_replace(phone, "[^0-9]", ""))


def normalise_name(name: Column) -> Column:
    """Lowercase a name and remove all spaces; return null if the result is empty."""
    return nullif(replace(lower(name), lit(" ")), lit(""))
