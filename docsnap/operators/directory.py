"""The full cleaning chain and the conformed snapshot.

``clean_directory`` turns raw directory records (the staged-row shape,
whether read from staged sheets or extracted from responses) into cleaned
records: civility, person name, specialty category, city, prefixed phones,
languages, gender and timestamps, then the platform's own scrubbing.
``conform`` maps cleaned records to the sixteen stored columns and gives
the five dimension columns their ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsnap.functions import names, places, values
from docsnap.functions.rules import CityRules, NameWords
from docsnap.functions.text import is_blank, py_strip
from docsnap.operators import dimensions
from docsnap.schemas import DIMENSIONS, LISTING_COLUMNS

ACTIVITY_WINDOW_DAYS = 45

# Platform profiles: which scrubbing each platform's records receive.
PROFILES = {
    "dabadoc": {"id_last_dash_token": True, "hyphens_to_spaces": ["practitioner_id", "status", "civility",
                                                                  "first_name", "last_name"],
                "null_tokens": ["practitioner_id", "status", "civility", "first_name", "last_name"],
                "arabic_word": ["practitioner_id", "status", "civility", "first_name", "last_name"],
                "strip_arabic": [], "strip_hyphens": []},
    "med": {"id_last_dash_token": False, "hyphens_to_spaces": [],
            "null_tokens": ["practitioner_id", "status", "civility", "phone", "whatsapp"],
            "strip_arabic": ["practitioner_id", "status", "civility", "phone", "whatsapp"],
            "strip_hyphens": []},
    "docdialy": {"id_last_dash_token": False, "hyphens_to_spaces": [], "null_tokens": [],
                 "strip_arabic": [], "strip_hyphens": []},
    "nabady": {"id_last_dash_token": False, "hyphens_to_spaces": [],
               "null_tokens": ["practitioner_id", "status", "civility", "email"],
               "strip_arabic": ["practitioner_id", "status", "civility", "email"],
               "strip_hyphens": ["practitioner_id", "status", "civility"]},
}


def _text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def _platform_scrub(df: DataFrame, null_tokens: list[str]) -> DataFrame:
    platform = F.col("_platform")
    out = df
    for col in ("practitioner_id", "status", "civility", "first_name", "last_name",
                "phone", "whatsapp", "email"):
        expr = F.col(col)
        for name, prof in PROFILES.items():
            e = F.col(col)
            if col in prof["hyphens_to_spaces"]:
                e = F.regexp_replace(e, "-", " ")
            if col in prof.get("arabic_word", []):
                e = F.replace(e, F.lit(values.ARABIC_WORD), F.lit("Arabe"))
            if col in prof["strip_arabic"]:
                e = values.strip_arabic(e, hyphens=col in prof["strip_hyphens"])
            if col in prof["null_tokens"]:
                e = values.scrub_null_token(e, null_tokens)
            expr = F.when(platform == name, e).otherwise(expr)
        out = out.withColumn(col, expr)
    return out


def clean_directory(raw: DataFrame, words: NameWords, city_rules: CityRules,
                    specialty_rules: list[tuple[str, str]], carry: list[str] | None = None) -> DataFrame:
    """Clean raw directory records (staged-row columns plus ``sheet``);
    ``carry`` names extra columns passed through unchanged."""
    carry = list(carry or [])
    platform = F.lower(values.sheet_platform(F.col("sheet")))
    has_full = ~is_blank(F.col("full_name"))
    named = names.with_clean_name(raw, "full_name", "_clean_name", words)
    named = names.with_split_name(named, "_clean_name", "_split_first", "_split_last", words)
    split = F.struct(F.col("_split_first").alias("first_name"), F.col("_split_last").alias("last_name"))
    city_source = F.when(is_blank(F.col("city_text")), places.detect_city(F.col("address"), city_rules)).otherwise(
        F.col("city_text")
    )
    staged = named.select(
        "*",
        platform.alias("_platform"),
        F.when(has_full, split).otherwise(
            F.struct(_text("first_name").alias("first_name"), _text("last_name").alias("last_name"))
        ).alias("_names"),
        places.normalize_city(city_source, city_rules).alias("_city"),
    )
    prefix = places.dial_prefix(F.col("_city"), city_rules)
    pid = py_strip(_text("practitioner_id"))
    pid = F.when(F.col("_platform") == "dabadoc", values.trailing_id(pid)).when(
        F.col("_platform") == "docdialy", F.regexp_replace(pid, r"\.0$", "")
    ).otherwise(pid)
    civility = F.when(has_full, names.civility(F.col("full_name"), words.get("civility"))).otherwise(
        _text("civility")
    )
    civility = F.when(F.col("_platform") == "nabady", F.regexp_replace(civility, r"\.", "")).otherwise(civility)
    cleaned = staged.select(
        "sheet", "page_no", "pos", "_platform", *carry,
        pid.alias("practitioner_id"),
        values.recoded_status(F.col("sheet"), F.col("status_text")).alias("status"),
        civility.alias("civility"),
        names.tidy_name(F.col("_names.first_name")).alias("first_name"),
        names.tidy_name(F.col("_names.last_name")).alias("last_name"),
        F.when(F.col("_platform") == "nabady", values.gender_text(F.col("_platform"), F.col("gender_text")))
        .otherwise(F.lit("")).alias("gender"),
        places.classify_specialty(F.col("specialty_text"), specialty_rules).alias("specialty"),
        F.col("_city").alias("city"),
        values.parse_iso_timestamp(F.col("birth_date_text")).alias("birth_date"),
        places.normalize_phones(_text("phone_text"), prefix).alias("phone"),
        places.normalize_phones(_text("whatsapp_text"), prefix).alias("whatsapp"),
        places.normalize_phones(_text("landline_text"), prefix).alias("landline"),
        py_strip(_text("email")).alias("email"),
        F.when(F.col("_platform") == "nabady", F.lit(ACTIVITY_WINDOW_DAYS)).cast("int").alias("activity_window_days"),
        values.parse_iso_timestamp(F.col("last_login_text")).alias("last_login"),
        F.coalesce(values.languages_text(F.col("languages")), F.lit("")).alias("languages"),
    )
    scrubbed = _platform_scrub(cleaned, words.get("null_token"))
    platform_name = F.concat(F.upper(F.substring("_platform", 1, 1)), F.substring("_platform", 2, 1 << 30))
    return scrubbed.withColumn("platform", platform_name).drop("_platform").fillna(
        "", subset=["practitioner_id", "status", "civility", "first_name", "last_name", "gender",
                    "specialty", "city", "phone", "whatsapp", "landline", "email"]
    )


def in_load_scope(cleaned: DataFrame, history: DataFrame, full: bool | Column = False) -> DataFrame:
    """Keep every row of a platform's first load (no history row of that
    platform) and engaged rows otherwise; every row where ``full`` holds
    (a flag, or a boolean column per row)."""
    if isinstance(full, bool) and full:
        return cleaned
    seen = history.select(F.lower(F.col("platform.label")).alias("_p")).distinct().withColumn(
        "_seen", F.lit(True)
    )
    joined = cleaned.withColumn("_p", F.lower("platform")).join(seen, "_p", "left")
    keep = F.col("_seen").isNull() | F.col("status").isin("Actif", "Passif")
    if not isinstance(full, bool):
        keep = keep | F.coalesce(full, F.lit(False))
    return joined.where(keep).drop("_p", "_seen")


def first_seen_only(cleaned: DataFrame, platforms: list[str]) -> DataFrame:
    """Keep the first row of each practitioner of ``platforms`` per load in
    page order; other platforms keep every row."""
    key = F.struct(F.col("page_no").isNull().alias("_late"), "page_no", "pos")
    ranked = cleaned.withColumn("_k", key)
    scoped = ranked.where(F.col("platform").isin(platforms))
    first = scoped.groupBy("platform", "practitioner_id").agg(F.min("_k").alias("_k"))
    kept = scoped.join(first, ["platform", "practitioner_id", "_k"], "left_semi")
    others = ranked.where(~F.col("platform").isin(platforms))
    return kept.unionByName(others).drop("_k")


def conform(cleaned: DataFrame, known_ids: DataFrame, snapshot_ts: Column) -> DataFrame:
    """The sixteen stored columns, with dimension ids: the registry's id for
    a label's folded key, else its hashed id.  Labels are trimmed and a blank
    label becomes the placeholder."""
    def label(c: str) -> Column:
        t = py_strip(F.col(c))
        return F.when(t.isNull() | (t == ""), F.lit(dimensions.PLACEHOLDER)).otherwise(t)

    labelled = cleaned.select(
        *[c for c in cleaned.columns if c not in DIMENSIONS],
        *[label(c).alias(c) for c in DIMENSIONS],
    )
    out = dimensions.with_ids(labelled, known_ids)
    return out.withColumn("snapshot_ts", snapshot_ts.cast("timestamp_ntz")).select(*LISTING_COLUMNS)
