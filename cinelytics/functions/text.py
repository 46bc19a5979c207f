"""Text helpers: Unicode-digit years and normalised titles.

Year parsing stays on the JVM: every Unicode decimal digit is translated to
its ASCII digit with ``translate``, then the text is checked and cast.  Title
normalisation needs Unicode NFC and full case folding, which Spark's built-in
functions do not offer, so it is a vectorised pandas UDF applied per Arrow
batch.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def _decimal_digit_table() -> tuple[str, str]:
    """Every non-ASCII character of Unicode category Nd and its digit value.

    Built from the Unicode database rather than listed, since there are
    several hundred such characters.
    """
    source, target = [], []
    for code in range(0x80, sys.maxunicode + 1):
        char = chr(code)
        if unicodedata.category(char) == "Nd":
            source.append(char)
            target.append(str(unicodedata.digit(char)))
    return "".join(source), "".join(target)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_table()

# A year as typed: an optional sign, then decimal digits of any script.
_ASCII_YEAR = r"^[+-]?[0-9]+\z"


def parse_typed_year(text: Column) -> Column:
    """A typed year as an int, or null when it is not a valid 32-bit year.

    Valid text is an optional '+' or '-' followed by one or more decimal
    digits of any script, with nothing else and no spaces.
    """
    ascii_text = F.translate(text, _DIGITS_FROM, _DIGITS_TO)
    return F.when(ascii_text.rlike(_ASCII_YEAR), ascii_text.try_cast("int"))


def decimal_digit_sql_translation(column: str) -> str:
    """SQL text translating every Unicode decimal digit of ``column`` to ASCII."""
    return f"translate({column}, '{_DIGITS_FROM}', '{_DIGITS_TO}')"


# White space per the Unicode White_Space property: TAB, LF, VT, FF, CR,
# SPACE, NEXT LINE, NO-BREAK SPACE, OGHAM SPACE MARK, EN QUAD through HAIR
# SPACE, LINE SEPARATOR, PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE, MEDIUM
# MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITE_SPACE = "[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
_WHITE_RUN = re.compile(WHITE_SPACE)


def _single_spaced(text: str) -> str:
    return _WHITE_RUN.sub(" ", text).strip(" ")


def normalize_title_text(title: str | None) -> str | None:
    """NFC, then full case folding, then trimmed and collapsed white space."""
    if title is None:
        return None
    return _single_spaced(unicodedata.normalize("NFC", title).casefold())


@F.pandas_udf(StringType())
def normalize_title(titles: pd.Series) -> pd.Series:
    """Vectorised ``normalize_title_text`` over an Arrow batch of titles."""
    return titles.map(normalize_title_text, na_action="ignore")


@F.pandas_udf(StructType().add("tidy", StringType()).add("folded", StringType()))
def tidied(texts: pd.Series) -> pd.DataFrame:
    """Each text in NFC with single spaces, and the same with its case folded; both null if nothing is left."""
    tidy = texts.map(lambda text: _single_spaced(unicodedata.normalize("NFC", text)) or None, na_action="ignore")
    return pd.DataFrame({"tidy": tidy, "folded": tidy.map(str.casefold, na_action="ignore")}, dtype=object)
