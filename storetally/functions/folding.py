"""Case folding and Latin accent removal for case- and accent-insensitive text comparison."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_case_and_accents(col_name: str) -> Column:
    """Case-fold a string column and strip accents from Latin letters.

    Spark's accent-insensitive collations would also drop control characters and the vowel signs of other scripts.
    This function preserves them, and treats precomposed and decomposed characters as equal.
    """
    composed_chars, decompositions = _build_decomposition_table()
    # Upper-casing first also expands letters such as the sharp s to their multi-character equivalents.
    case_folded = F.translate(
        F.lower(F.replace(F.upper(col_name), F.lit("ẞ"), F.lit("SS"))), "ς", "σ"
    )

    def decompose(char: Column) -> Column:
        return F.coalesce(
            F.get(
                F.split(F.lit(decompositions), " "),
                F.position(char, F.lit(composed_chars)) - 1,
            ),
            char,
        )

    decomposed = F.array_join(F.transform(F.split(case_folded, ""), decompose), "")
    unaccented = F.regexp_replace(decomposed, r"(\p{IsLatin})\p{Mn}+", "$1")
    return F.when(F.octet_length(col_name) > F.length(col_name), unaccented).otherwise(
        F.lower(col_name)
    )


@cache
def _build_decomposition_table() -> tuple[str, str]:
    """Return the precomposed lowercase and uncased characters, and their space-separated NFD decompositions."""
    nfd_by_char = {
        chr(code_point): unicodedata.normalize("NFD", chr(code_point))
        for code_point in range(0x10000)
    }
    composed_chars = [
        char
        for char, nfd in nfd_by_char.items()
        if nfd != char == char.lower() and unicodedata.decomposition(char)
    ]
    return "".join(composed_chars), " ".join(
        nfd_by_char[char] for char in composed_chars
    )
