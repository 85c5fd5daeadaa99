"""Normalization and validation of profile fields: emails, phone numbers and ages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterline.functions.text import digits


def email_key(email: Column) -> Column:
    """Return the trimmed, lowercased email as an identity match key; null for placeholders without an ``@``."""
    return F.when(email.contains("@"), F.lower(F.trim(email)))


def phone_key(phone: Column) -> Column:
    """Return a phone number's digits as an identity match key; null if there are fewer than seven or all are zero."""
    return F.regexp_substr(digits(phone), F.lit(r"\A(?!0*+\z)\d{7,}"))


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an email; null unless it has exactly one ``@``, text on both sides and no inner spaces."""
    return F.when(F.trim(email).rlike(r"\A[^@ ]++@[^@ ]++\z"), F.lower(F.trim(email)))


def normalize_phone(phone: Column, dial_code: Column) -> Column:
    """A phone number in international form, such as ``+8011746447967``; null if it cannot be brought into it.

    ``dial_code`` takes the place of the single leading zero of a national number.
    """
    stripped = F.translate(phone, " ().-", "")
    international = (
        F.when(
            stripped.startswith("00"),
            F.concat(F.lit("+"), F.substr(stripped, F.lit(3))),
        )
        .when(
            stripped.startswith("0"),
            F.concat(F.lit("+"), dial_code, F.substr(stripped, F.lit(2))),
        )
        .otherwise(stripped)
    )
    return F.regexp_substr(international, F.lit(r"\A\+[1-9]\d{7,14}\z"))


def plausible_age(age: Column) -> Column:
    """Return ``age`` if it is between 0 and 120 inclusive, otherwise null."""
    return F.when(age.between(0, 120), age)


def age_band(age: Column) -> Column:
    """Bucket a plausible age by decade: 30 to 39 becomes 30."""
    return plausible_age(age) - age % 10
