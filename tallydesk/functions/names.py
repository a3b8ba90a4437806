"""Candidate name normalization and validation."""

import functools
import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_LATIN_CODE_POINTS = range(0xC0, 0x1F00)


@functools.cache
def _build_base_letter_map() -> dict[str, str]:
    """Map accented lowercase letters to their a-z base letters using NFD decomposition."""
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, _LATIN_CODE_POINTS)
    }
    return {
        letter: base
        for letter, base in base_letters.items()
        if base in string.ascii_lowercase
    }


def bare_name(name: Column) -> Column:
    """Normalize a name to lowercase a-z, stripping quoted nicknames, accents, spaces and punctuation."""
    base_letters = _build_base_letter_map()
    lowercased = F.lower(F.regexp_replace(name, '"[^"]*"', ""))
    return F.regexp_replace(
        F.translate(lowercased, "".join(base_letters), "".join(base_letters.values())),
        "[^a-z]",
        "",
    )


def has_mojibake(name: Column) -> Column:
    """Check whether a name shows signs of UTF-8 decoded as Latin-1."""
    return name.rlike(r"[ÃÂ][\x80-\xBF]")
