"""Text expressions with Python string semantics, built from Spark functions.

Listing data was historically cleaned with Python's ``str`` methods, whose
behaviour differs from Spark's built-ins in a few ways that change results:
``initcap`` only capitalises after white space, ``trim`` only removes the
space character, and Spark has no Unicode normaliser.  The helpers below
reproduce the Python behaviour with JVM-side expressions only.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's "cased" characters (upper, lower and title case letters, with
# the Other_Uppercase and Other_Lowercase marks); runs of them, or of
# anything else.
_CASED = r"\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}"
_CASED_RUNS = rf"([{_CASED}]+|[^{_CASED}]+)"


@lru_cache(maxsize=1)
def _titlecase_exceptions() -> dict[str, str]:
    """Characters whose Python title case differs from their upper case
    (the sharp s, digraphs, ligatures, Georgian letters...), generated from
    the running Python's Unicode tables."""
    out = {}
    for cp in range(0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if ch.title() != ch.upper():
            out[ch] = ch.title()
    return out


def _title_first(ch: Column) -> Column:
    exceptions = _titlecase_exceptions()
    mapping = F.create_map(*[F.lit(x) for kv in exceptions.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, ch), F.upper(ch))


def py_title(c: Column) -> Column:
    """Title case as Python's ``str.title``: the first character of every
    run of cased characters upper-cased, the rest of the run lower-cased
    ('jean-pierre d'urgence' -> 'Jean-Pierre D'Urgence').  Uncased
    characters - digits, punctuation, and letters without case such as
    Arabic - end a run."""
    runs = F.regexp_extract_all(c, F.lit(_CASED_RUNS), 1)
    titled = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(rf"^[{_CASED}]"),
            F.concat(_title_first(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(titled, ""))


# Python's white space (``str.isspace``): Unicode white space plus the
# ASCII information separators U+001C..U+001F.
WS = r"[\s\x{1C}-\x{1F}]"


def py_strip(c: Column) -> Column:
    """Remove leading and trailing white space as ``str.strip`` does."""
    return F.regexp_replace(c, rf"(?U)^{WS}+|{WS}+$", "")


def collapse_ws(c: Column) -> Column:
    """Collapse runs of white space to one space and strip the ends."""
    return py_strip(F.regexp_replace(c, rf"(?U){WS}+", " "))


def py_capitalize(c: Column) -> Column:
    """``str.capitalize``: first character upper, the rest lower."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str, str]:
    """Translation table from precomposed characters to their base letters.

    Built from ``unicodedata``: every BMP character whose canonical
    decomposition (NFD), without combining marks (category Mn), is one
    character maps to that character; characters that decompose to marks only
    are deleted.  Characters whose decomposition keeps several characters are
    listed separately and left unchanged.
    """
    src, dst, deleted = [], [], []
    for cp in range(0x00C0, 0x10000):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        nfd = unicodedata.normalize("NFD", ch)
        if nfd == ch:
            continue
        base = "".join(x for x in nfd if unicodedata.category(x) != "Mn")
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
        elif len(base) == 0:
            deleted.append(ch)
    return "".join(src), "".join(dst), "".join(deleted)


def strip_accents(c: Column) -> Column:
    """NFD, then drop combining marks, for characters of the Basic
    Multilingual Plane that decompose to one base character."""
    src, dst, deleted = _accent_table()
    mapped = F.translate(c, src + deleted, dst)
    return F.regexp_replace(mapped, r"\p{Mn}", "")


def fold_label(c: Column) -> Column:
    """Match key of a dimension label: trim, lower-case, decompose and drop
    combining marks, so 'Fès', 'FES' and ' fes ' share the key 'fes'."""
    return strip_accents(F.lower(py_strip(c)))


def python_fold(text: str) -> str:
    """Pure-Python version of :func:`fold_label`, for tests and docs."""
    nfd = unicodedata.normalize("NFD", text.strip().lower())
    return "".join(x for x in nfd if unicodedata.category(x) != "Mn")


def hashed_id(prefix: str, field: str, key: Column) -> Column:
    """Deterministic id: prefix, '_', and the first ten hex digits of the
    SHA-1 of the UTF-8 text ``field:key``."""
    digest = F.sha1(F.concat(F.lit(field + ":"), key).cast("binary"))
    return F.concat(F.lit(prefix + "_"), F.substring(digest, 1, 10))


def quote_regex(word: str) -> str:
    """Quote a literal for a Java regular expression."""
    return "\\Q" + word.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def is_blank(c: Column) -> Column:
    """Null, or only white space."""
    return c.isNull() | (py_strip(c) == "")


if sys.maxunicode < 0x10FFFF:  # pragma: no cover - narrow builds do not exist on 3.13
    raise RuntimeError("a wide Unicode build of Python is required")
