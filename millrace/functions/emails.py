"""Email address normalization for grouping and join keys."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, translate, trim, when

PLACEHOLDER_SUFFIX = ".invalid"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so that distinct non-ASCII addresses never collide."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def email_domain(email: Column) -> Column:
    """Return the lowercased domain after the last ``@``, or null if there is no ``@``."""
    return when(email.contains("@"), ascii_lower(substring_index(email, "@", -1)))


def normalize_personal_email(email: Column) -> Column:
    """Trim and lowercase the address. Return null if it has no ``@`` or is a placeholder."""
    address = ascii_lower(trim(email))
    return when(address.contains("@") & ~address.endswith(PLACEHOLDER_SUFFIX), address)
