"""Column expressions for cleaning and comparing free text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalize_name(text: Column | str) -> Column:
    """Trim spaces and lowercase a name for comparison; null if the result is empty."""
    return F.lower(null_if_empty(F.trim(text)))


def digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, r"\D+", "")


def shape(text: Column | str) -> Column:
    """Return the format mask of ``text``, replacing ASCII digits with ``9`` and ASCII letters with ``A``."""
    return F.translate(text, string.digits + string.ascii_letters, "9" * 10 + "A" * 52)


def matches_template(text: Column, template: Column) -> Column:
    """Return whether ``text`` matches ``template``: ``9`` is a digit, ``A`` an uppercase letter, the rest literal."""

    def matches_char(char: Column, template_char: Column) -> Column:
        return (
            F.when(template_char == "9", char.between("0", "9"))
            .when(template_char == "A", char.between("A", "Z"))
            .otherwise(char == template_char)
        )

    positions = F.sequence(F.lit(1), F.length(template))
    all_match = F.forall(
        positions,
        lambda pos: matches_char(
            F.substring(text, pos, 1), F.substring(template, pos, 1)
        ),
    )
    return (F.length(text) == F.length(template)) & all_match
