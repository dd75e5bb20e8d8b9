"""Column expressions for search terms."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchlens.functions.arrays import evaluate_once, coalesce_to_empty

MISSING = "N/A"


def normalize_term(text: Column | str) -> Column:
    """Lowercase a term and trim leading and trailing spaces. Terms are compared in this form."""
    return F.trim(F.lower(text))


def fill_missing_text(text: Column | str) -> Column:
    """Replace null text with ``N/A``."""
    return F.coalesce(text, F.lit(MISSING))


def join_names(names: Column | str, null_replacement: str = "") -> Column:
    """Join an array with commas, using ``null_replacement`` for null elements. A null array returns an empty string."""
    return F.array_join(coalesce_to_empty(names), ", ", null_replacement)


def words(text: Column | str) -> Column:
    """Split text into lowercase words on any Unicode whitespace."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"(?U)\S+"), 0)


def contains_any(
    text: Column | str, terms: Iterable[str], *, whole_word: bool = False
) -> Column:
    """Check whether the text contains any of the terms, ignoring case. Null text returns null.

    Terms match as substrings ("order" matches "border") unless ``whole_word`` is set.
    """
    lower_terms = [term.lower() for term in terms]
    if whole_word and lower_terms:
        return F.lower(text).rlike(
            rf"(?U)(?<!\w)(?:{'|'.join(map(re.escape, lower_terms))})(?!\w)"
        )
    terms_array = F.lit(lower_terms).cast("array<string>")
    return evaluate_once(
        F.lower(text),
        lambda lower_text: F.exists(
            terms_array, lambda term: lower_text.contains(term)
        ),
    )
