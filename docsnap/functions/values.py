"""Small value repairs: null tokens, stripped characters, ids from URLs,
timestamps, languages, gender and status texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docsnap.functions.text import py_capitalize, py_strip

ARABIC_AND_BRACKETS = r"[\x{0600}-\x{06FF}\x{0750}-\x{077F}\x{08A0}-\x{08FF}<>]"
# The Arabic word for Arabic, shown as 'Arabe' in language lists.
ARABIC_WORD = "عربي"

_ISO = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?\z"
)


def scrub_null_token(value: Column, tokens: list[str]) -> Column:
    """'' when the whole trimmed, lower-cased value is a null token."""
    return F.when(F.lower(py_strip(value)).isin([t.lower() for t in tokens]), F.lit("")).otherwise(value)


def strip_arabic(value: Column, hyphens: bool = False) -> Column:
    """Remove Arabic script and angle brackets, and hyphens if asked."""
    out = F.regexp_replace(value, ARABIC_AND_BRACKETS, "")
    return F.regexp_replace(out, "-", "") if hyphens else out


def trailing_id(url: Column) -> Column:
    """Last '-' token of the last path segment, trailing '/' and '-' cut."""
    cut = F.regexp_replace(url, "[/-]+$", "")
    return F.substring_index(F.substring_index(cut, "/", -1), "-", -1)


def parse_iso_timestamp(text: Column) -> Column:
    """ISO date or date-time text to ``timestamp_ntz``; any 'Z' or offset is
    dropped (wall-clock kept); anything else is null."""
    date = F.regexp_extract(text, _ISO, 1)
    time = F.regexp_extract(text, _ISO, 2)
    valid = text.rlike(_ISO)
    wall = F.concat(date, F.lit(" "), F.when(time == "", F.lit("00:00:00")).otherwise(time))
    return F.when(valid, wall.try_cast("timestamp_ntz"))


def languages_text(languages: Column) -> Column:
    """A language list joined by ', ' with the Arabic word for Arabic shown as
    'Arabe'.
    """
    return F.replace(F.array_join(languages, ", "), F.lit(ARABIC_WORD), F.lit("Arabe"))


def gender_text(platform: Column, gender: Column) -> Column:
    """docdialy codes to French words; nabady trimmed and capitalised;
    other platforms trimmed."""
    t = py_strip(gender)
    low = F.lower(t)
    docdialy = F.when(low == "male", "Homme").when(low == "female", "Femme").otherwise("")
    return (
        F.when(platform == "docdialy", docdialy)
        .when(platform == "nabady", py_capitalize(t))
        .otherwise(t)
    )


def recoded_status(sheet: Column, status_text: Column) -> Column:
    """Docdialy sheets: 'Réel Actif'/'Actif' -> Actif, 'Réel Passif'/'Passif'
    -> Passif, anything else -> Fictif.  Other sheets: trimmed text."""
    t = py_strip(status_text)
    docdialy = (
        F.when(t.isin("Réel Actif", "Actif"), "Actif")
        .when(t.isin("Réel Passif", "Passif"), "Passif")
        .otherwise("Fictif")
    )
    return F.when(sheet.startswith("docdialy"), docdialy).otherwise(F.coalesce(t, F.lit("")))


def load_status(status_text: Column) -> Column:
    """Status a load sees: trimmed text with the 'Réel' forms recoded."""
    t = py_strip(status_text)
    return F.when(t == "Réel Actif", "Actif").when(t == "Réel Passif", "Passif").otherwise(t)


def sheet_platform(sheet: Column) -> Column:
    """Platform part of a staged sheet name (before '_raw_')."""
    return F.substring_index(sheet, "_raw_", 1)


def ntz_literal(value) -> Column:
    """A wall-clock timestamp literal (``timestamp_ntz``) from a Python
    datetime, independent of the driver's and the session's time zones."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
