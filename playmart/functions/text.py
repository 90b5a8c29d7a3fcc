"""Text expressions for normalising names and parsing user agents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
)


def normalise_nfc(column: str) -> Column:
    """Normalise text to Unicode NFC.

    Spark SQL has no built-in function for this, so non-ASCII text is passed to the ICU
    library that ships with Spark. This keeps processing inside the JVM.
    """
    compose_sql = (
        f"java_method('com.ibm.icu.text.Normalizer', 'compose', {column}, false)"
    )
    return expr(
        f"if(octet_length({column}) > length({column}), {compose_sql}, {column})"
    )


def normalise_text(column: str) -> Column:
    """Normalise text to NFC, lowercase it, collapse repeated spaces and trim it."""
    return trim(regexp_replace(lower(normalise_nfc(column)), " {2,}", " "))


def platform(user_agent_col: str) -> Column:
    """Extract the platform, the first item in a user agent's first parentheses, or null if absent."""
    return nullif(
        trim(regexp_extract(user_agent_col, r"\A[^(]*\(([^;)]*)[;)]", 1)), lit("")
    )
