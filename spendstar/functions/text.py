"""String expressions for cases where the similar Spark built-ins would silently return different results."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: six control characters, plus all space, line and paragraph separators.
WHITE_SPACE = "\t\n\v\f\r\x85" + "".join(
    char
    for char in map(chr, range(0x3001))
    if unicodedata.category(char).startswith("Z")
)

_WORD_SEPARATORS = "| "


def strip(text: Column | str) -> Column:
    """Trim all Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def title_case(text: Column | str) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    ``initcap`` only starts words after spaces, so it mishandles "Rosa-Lina D'Évora". Inserting a
    temporary separator after each remaining non-letter makes it treat those as word boundaries too.
    """
    delimited_text = F.regexp_replace(text, r"[^\p{L} ]", "$0" + _WORD_SEPARATORS)
    return F.replace(F.initcap(delimited_text), F.lit(_WORD_SEPARATORS))


def zero_fill(text: Column, width: int) -> Column:
    """Left-pad with zeros. ``lpad`` alone would also truncate, making an invalid card number look valid."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def card_label() -> Column:
    """Build a card's display label, such as ``Ana Lima (****0042)``."""
    return F.concat("holder_name", F.lit(" (****"), "card_last4", F.lit(")"))


def without_accents(text: Column | str) -> Column:
    """Strip accents by applying NFD normalisation and removing combining marks.

    Spark has no built-in Unicode normalisation, so this uses a pandas UDF. To limit the Python
    overhead, apply it to dimension tables rather than the fact table.
    """

    @F.pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD")

    return F.regexp_replace(decompose(text), r"\p{M}+", "")
