"""Text helpers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

# The Unicode White_Space characters: ASCII controls \t \n \v \f \r, space, next
# line, no-break space, ogham space mark, the spaces U+2000-U+200A, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_unicode(col: Column | str) -> Column:
    """Trim Unicode white space (tabs, CR, LF, no-break and other spaces) from both ends.

    Spark's ``trim`` removes only the ASCII space.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def _normal_form_one(value: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", value).casefold().split())


@F.pandas_udf(T.StringType())
def normal_form(names: pd.Series) -> pd.Series:
    """Unicode NFKC, then full case folding, then white space runs collapsed and trimmed.

    Arrow-batched; NULL stays NULL. Spark has no NFKC or full case folding built in.
    """
    return names.map(_normal_form_one, na_action="ignore")
