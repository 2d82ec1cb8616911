"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REST = 2147483647  # substring length meaning "to the end"


def sentence_case(col: Column | str) -> Column:
    """Trim spaces, upper-case the first character and lower-case the rest.

    ``' fEMALE '`` becomes ``Female`` and ``prefer NOT to say`` becomes
    ``Prefer not to say``; an empty string stays empty and NULL stays NULL.
    Unlike ``initcap``, later words keep a lower-case first letter.
    """
    t = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, _REST)))
