"""Text cleansing used for dimension attributes and business keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: str | Column) -> Column:
    """Lower-case after removing leading and trailing spaces.

    Only the space character is stripped; tabs, inner spaces and accents
    are kept, so 'são' and 'sao' stay different values."""
    return F.lower(F.trim(_col(c)))


def upper_code(c: str | Column) -> Column:
    """Upper-case a code such as a state, without trimming it."""
    return F.upper(_col(c))


def rtrim_lower(c: str | Column) -> Column:
    """Case- and trailing-space-insensitive form used to match category names."""
    return F.lower(F.rtrim(_col(c)))


def is_blank(c: str | Column) -> Column:
    """True for an empty string or one made only of spaces (NULL is not blank)."""
    return F.trim(_col(c)) == F.lit("")


def is_whitespace_only(c: str | Column) -> Column:
    """True for NULL-free strings holding no character other than white space."""
    return F.regexp_like(_col(c), F.lit(r"^\s*$"))


def _nfc_lower_strip(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).lower().strip()


def _strip_marks(s: str | None) -> str | None:
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    return unicodedata.normalize(
        "NFC", "".join(ch for ch in decomposed if not unicodedata.combining(ch)))


@F.pandas_udf(T.StringType())
def unicode_fold(s: pd.Series) -> pd.Series:
    """NFC composition, lower-casing and trimming of white space (vectorised)."""
    return s.map(_nfc_lower_strip)


@F.pandas_udf(T.StringType())
def compose_lower(s: pd.Series) -> pd.Series:
    """NFC composition and lower-casing, spaces untouched (vectorised)."""
    return s.map(lambda text: None if text is None else unicodedata.normalize("NFC", text).lower())


@F.pandas_udf(T.StringType())
def strip_accents(s: pd.Series) -> pd.Series:
    """Remove combining marks, so 'são' and 'sao' compare equal (vectorised)."""
    return s.map(_strip_marks)
