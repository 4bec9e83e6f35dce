"""String predicates and name normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_nonempty(text: Column) -> Column:
    """Return whether ``text`` is non-empty. Null input gives null, which filters treat as false."""
    return text != ""


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is empty or contains only whitespace."""
    return ~text.rlike(r"(?U)\S")


def normalize_case_and_spaces(name: Column) -> Column:
    """Lowercase and trim ``name``, and collapse repeated spaces."""
    return F.regexp_replace(F.trim(F.lower(name)), " {2,}", " ")


def normalize_nfc(text: Column) -> Column:
    """Normalize ``text`` to Unicode NFC with a pandas UDF, as Spark has no built-in for it.

    ASCII is already normalized, so only non-ASCII values are sent to Python. The UDF is marked
    non-deterministic so the optimizer does not duplicate it in filters pushed below an aggregation.
    """
    nfc_udf = F.pandas_udf(
        lambda series: series.str.normalize("NFC"), "string"
    ).asNondeterministic()
    non_ascii_text = F.when(F.octet_length(text) != F.length(text), text)
    return F.coalesce(nfc_udf(non_ascii_text), text)


def fold_name(name: Column) -> Column:
    """Normalize the case, spacing and Unicode form of ``name``."""
    return normalize_case_and_spaces(normalize_nfc(name))


def platform(user_agent: Column) -> Column:
    """Extract the first item inside a user agent's parentheses, or null if there is none."""
    return F.nullif(F.trim(F.regexp_extract(user_agent, r"\(([^;)]*)", 1)), F.lit(""))
