"""Text keys for matching names and titles across case, width and spacing.

Spark has no Unicode compatibility normalisation, so NFKC and full case
folding run in a vectorised pandas UDF (one Arrow batch at a time); the
rest of the work (tokenising, grouping, deduplication) stays in built-in
expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def fold(texts: pd.Series) -> pd.Series:
    """NFKC normalisation followed by full Unicode case folding."""
    return texts.map(
        lambda s: unicodedata.normalize("NFKC", s).casefold()
        if isinstance(s, str) else None)


@F.pandas_udf(T.StringType())
def fold_name(texts: pd.Series) -> pd.Series:
    """``fold`` plus trimming and collapsing white-space runs to one space."""
    return texts.map(
        lambda s: " ".join(unicodedata.normalize("NFKC", s).casefold().split())
        if isinstance(s, str) else None)


# Tokens: maximal runs of Unicode letters, combining marks and decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def tokens(folded: Column) -> Column:
    """Array of the word tokens of already folded text."""
    return F.regexp_extract_all(folded, F.lit(f"({TOKEN_PATTERN})"), 1)


# Latin transliteration of the Russian Cyrillic and the Greek alphabets
# (lower case; upper case is folded first), in alphabet order.
CYRILLIC_TO_LATIN = {
    "а": "a", "б": "b", "в": "v", "г": "g", "д": "d", "е": "e", "ё": "e",
    "ж": "zh", "з": "z", "и": "i", "й": "i", "к": "k", "л": "l", "м": "m",
    "н": "n", "о": "o", "п": "p", "р": "r", "с": "s", "т": "t", "у": "u",
    "ф": "f", "х": "kh", "ц": "ts", "ч": "ch", "ш": "sh", "щ": "shch",
    "ъ": "", "ы": "y", "ь": "", "э": "e", "ю": "iu", "я": "ia",
}
GREEK_TO_LATIN = {
    "α": "a", "β": "v", "γ": "g", "δ": "d", "ε": "e", "ζ": "z", "η": "i",
    "θ": "th", "ι": "i", "κ": "k", "λ": "l", "μ": "m", "ν": "n", "ξ": "x",
    "ο": "o", "π": "p", "ρ": "r", "σ": "s", "ς": "s", "τ": "t", "υ": "y",
    "φ": "f", "χ": "ch", "ψ": "ps", "ω": "o",
}
_TRANSLIT = str.maketrans({**CYRILLIC_TO_LATIN, **GREEK_TO_LATIN})


# Scripts in which a combining mark is an accent and not part of the letter.
_ACCENTED = ("LATIN", "GREEK", "CYRILLIC")


def _match_key(s):
    if not isinstance(s, str):
        return None
    out, accented = [], False
    for ch in unicodedata.normalize("NFKD", s.casefold()):
        if not unicodedata.category(ch).startswith("M"):
            accented = unicodedata.name(ch, "").startswith(_ACCENTED)
            out.append(ch if ch.isalnum() else " ")
        elif not accented:
            out.append(ch)
    return " ".join("".join(out).translate(_TRANSLIT).split()) or None


@F.pandas_udf(T.StringType())
def match_key(texts: pd.Series) -> pd.Series:
    """Spelling-insensitive key: compatibility decomposition, accents
    removed, case folded, Cyrillic and Greek transliterated to Latin,
    punctuation dropped and spaces collapsed."""
    return texts.map(_match_key)
