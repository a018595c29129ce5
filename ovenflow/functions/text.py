"""Text cleaning and the country standardization rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-cased, space-trimmed spellings that all mean the United States.
US_ALIASES = ("US", "USA", "U.S.", "UNITED STATES")
US_STANDARD = "USA"


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def title_words(col: Column) -> Column:
    """Upper-case the first letter of each space-separated word and lower-case the rest."""
    return F.initcap(col)


def standardize_country(col: Column | str, us_aliases: tuple[str, ...] = US_ALIASES) -> Column:
    """Map United States spellings to 'USA'; title-case any other trimmed value.

    Null stays null. Other variants (for example 'Deutschland' and 'Germany') are
    deliberately not merged: the rule only normalizes case and outer spaces.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = trim_spaces(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.upper(trimmed).isin(*us_aliases), F.lit(US_STANDARD))
        .otherwise(title_words(trimmed))
    )
