"""City, dialling prefix, phone and specialty expressions driven by the
ordered rule tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docsnap.functions.rules import CityRules
from docsnap.functions.text import py_strip, py_title, quote_regex

DEFAULT_PREFIX = "+212"


def first_contained(text: Column, rules: list[tuple[str, str]], default: Column) -> Column:
    """Value of the first rule (in list order) whose pattern is a substring
    of ``text``; ``default`` when none is."""
    out = default
    for pattern, value in reversed(rules):
        out = F.when(F.instr(text, F.lit(pattern)) > 0, F.lit(value)).otherwise(out)
    return out


def detect_city(address: Column, rules: CityRules) -> Column:
    """First 'detect' city whose name, lower-cased, occurs in the lower-cased
    address ('' if none).  Accents are not folded."""
    detect = [(p.lower(), v) for p, v in rules.get("detect")]
    return first_contained(F.lower(address), detect, F.lit(""))


def dial_prefix(city: Column, rules: CityRules) -> Column:
    """Country prefix from the first 'prefix' rule contained in the
    lower-cased city name, default Morocco."""
    return F.coalesce(
        first_contained(F.lower(city), rules.get("prefix"), F.lit(DEFAULT_PREFIX)),
        F.lit(DEFAULT_PREFIX),
    )


def normalize_city(city: Column, rules: CityRules) -> Column:
    """Trim; null tokens become ''; otherwise title case and then each alias
    rule in order replaces whole-word occurrences of its pattern."""
    t = py_strip(city)
    out = py_title(t)
    for pattern, value in rules.get("alias"):
        out = F.regexp_replace(
            out, rf"(?U)\b{quote_regex(pattern)}\b", value.replace("\\", "\\\\").replace("$", "\\$")
        )
    return F.when(F.lower(t).isin("nan", "none"), F.lit("")).otherwise(out)


def normalize_phones(phone: Column, prefix: Column) -> Column:
    """Every run of 7 to 20 digits of the cell (after removing spaces and
    hyphens), each given a country prefix, joined by ', ':

    starts with 212 -> '+' added; starts with 0 -> that zero replaced by the
    prefix; nine digits starting 5, 6 or 7 -> prefix added; else as is."""
    cleaned = F.regexp_replace(phone, "[ -]", "")
    runs = F.regexp_extract_all(cleaned, F.lit(r"(?U)(\d{7,20})"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(r.startswith("212"), F.concat(F.lit("+"), r))
        .when(r.startswith("0"), F.concat(prefix, F.substring(r, 2, 1 << 30)))
        .when((F.length(r) == 9) & r.rlike("^[567]"), F.concat(prefix, r))
        .otherwise(r),
    )
    return F.coalesce(F.array_join(fixed, ", "), F.lit(""))


def normalize_single_phone(phone: Column) -> Column:
    """Repair a cell holding one number: trim, drop a trailing '.0', delete
    U+202C, spaces and hyphens, then add the Moroccan prefix; a bare prefix
    or nothing gives ''."""
    t = py_strip(phone)
    t = F.regexp_replace(t, r"\.0$", "")
    t = F.regexp_replace(t, r"[\x{202C} \-]", "")
    out = (
        F.when(t.startswith("212"), F.concat(F.lit("+"), t))
        .when(t.startswith("0"), F.concat(F.lit(DEFAULT_PREFIX), F.substring(t, 2, 1 << 30)))
        .when((F.length(t) == 9) & t.rlike("^[567]"), F.concat(F.lit(DEFAULT_PREFIX), t))
        .otherwise(t)
    )
    return F.when(out.isin(DEFAULT_PREFIX, ""), F.lit("")).otherwise(out)


def classify_specialty(text: Column, rules: list[tuple[str, str]]) -> Column:
    """Category of the first keyword (by priority) contained in the
    lower-cased first specialty; unmatched text passes through title-cased;
    blank and null tokens give ''."""
    first = F.lower(py_strip(F.substring_index(text, ",", 1)))
    matched = first_contained(first, rules, py_title(first))
    return F.when(first.isNull() | first.isin("", "nan", "none"), F.lit("")).otherwise(matched)
