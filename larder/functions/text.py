"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of letters, digits and apostrophes; every other character stands alone.
_TOKEN = r"[\p{L}\p{N}']+|[^\p{L}\p{N}']"


def title_case(col: Column | str) -> Column:
    """Lower-case the text, then upper-case the first character of every word.

    Unlike Spark's ``initcap``, which only splits on spaces, hyphens and other punctuation also
    start a new word, so ``winston-salem`` becomes ``Winston-Salem`` and ``o'neil`` stays one word
    (``O'neil``). NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    tokens = F.regexp_extract_all(F.lower(c), F.lit(_TOKEN), 0)
    capped = F.transform(tokens, lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30)))
    return F.array_join(capped, "")
