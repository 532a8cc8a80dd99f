"""String normalisation for names, locations and codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CASED_LETTER = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def quote_identifier(name: str) -> str:
    """Quote a column or table name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def title_case(text: Column | str) -> Column:
    """Capitalise each sequence of cased letters (``o'vel 3d`` -> ``O'Vel 3D``). Null becomes ''.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted before each sequence.
    """
    padded = F.regexp_replace(null_to_empty(text), f"{_CASED_LETTER}+", " $0")
    return F.regexp_replace(F.initcap(padded), f" (?={_CASED_LETTER})", "")


def display_name(code: Column | str) -> Column:
    """Convert a code such as ``credit_card`` to ``Credit Card``. Null becomes ''."""
    return title_case(F.replace(code, F.lit("_"), F.lit(" ")))
