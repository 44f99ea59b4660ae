"""Text expressions: service keys, word splitting and canonical tag text."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# English stop words dropped from tag words.
TAG_STOP_WORDS = ["a", "an", "and", "at", "by", "for", "in", "is", "it", "of", "on", "or",
                  "the", "to", "with"]

# Runs of characters that are not letters. Accents are part of their letter, also where they are characters of their own.
NON_LETTER_RUN = r"[^\p{L}\p{M}]+"


def title_key(imdb_id: Column | str, prefix: str = "tt", width: int = 7) -> Column:
    """Service key: ``prefix`` plus the id zero-padded to at least ``width`` digits.

    ``format_string`` never cuts a longer id (``lpad`` would); NULL ids give NULL.
    """
    c = F.col(imdb_id) if isinstance(imdb_id, str) else imdb_id
    return F.when(c.isNotNull(), F.format_string(f"{prefix}%0{width}d", c))


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each string (NULL stays NULL)."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def canonical_text(col: Column | str) -> Column:
    """NFC form, lower-cased, trimmed, inner white space runs collapsed to one space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(F.lower(nfc(c)), r"\s+", " "))


def words(col: Column | str) -> Column:
    """Lower-cased words split at runs of non-letters, empty words dropped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(F.lower(c), NON_LETTER_RUN), lambda w: w != "")
