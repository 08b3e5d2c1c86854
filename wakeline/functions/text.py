"""String length and normalisation helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def stored_length(text: Column | str) -> Column:
    """Return the length excluding trailing spaces, which don't count towards a ``VARCHAR`` limit."""
    return F.length(F.rtrim(text))


def folded(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return F.lower(F.trim(text))
