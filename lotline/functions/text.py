"""Text helpers shared by staging, repair and the quality rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters after which title case starts a new word: ASCII white space and
# ASCII punctuation, except apostrophe, backtick and '=' (so "o'clock" stays
# "O'clock" while "vost-kerran" becomes "Vost-Kerran").
WORD_BREAKS = r"""\t\n\x0B\f\r !"#$%&()*+,\-./:;<>?@\[\\\]^_{|}~"""

# One word piece: a run of non-break characters ending in a break character,
# or the trailing run at the end of the text.
WORD_PIECE = f"[^{WORD_BREAKS}]*[{WORD_BREAKS}]|[^{WORD_BREAKS}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Lower-case the text, then upper-case the first character of every word.

    Unlike ``F.initcap`` (which only splits on spaces) a word also starts after
    punctuation. Case mapping is Unicode's. NULL stays NULL, '' stays ''.
    """
    c = _col(c)
    pieces = F.regexp_extract_all(F.lower(c), F.lit(WORD_PIECE), 0)
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(capitalised, ""))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and others stay)."""
    return F.trim(_col(c))


def is_blank(c: Column | str) -> Column:
    """NULL, or empty once spaces are trimmed. Never NULL itself."""
    c = _col(c)
    return c.isNull() | (trim_spaces(c) == F.lit(""))
