"""Cleaning jobs over staged rows.

Text rules run on the distinct values of a column: a value that repeats
across millions of rows is cleaned once, and the per-value results can be
joined back on the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsnap.functions import names, places, values
from docsnap.functions.rules import CityRules, NameWords
from docsnap.functions.text import is_blank, py_strip


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column``."""
    return df.where(F.col(column).isNotNull()).select(column).distinct()



def per_column_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-null (column, value) pairs of several string columns."""
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
    return (
        df.select(F.explode(entries).alias("e"))
        .select("e.column", "e.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )


def civilities(staged: DataFrame, words: NameWords) -> DataFrame:
    """Distinct full names with their civility title."""
    return distinct_values(staged, "full_name").select(
        "full_name", names.civility(F.col("full_name"), words.get("civility")).alias("civility")
    )


def clean_names(staged: DataFrame, words: NameWords) -> DataFrame:
    """Distinct full names with the person's name isolated."""
    return names.with_clean_name(distinct_values(staged, "full_name"), "full_name", "clean_name", words)


def entity_types(staged: DataFrame, words: NameWords) -> DataFrame:
    """Distinct full names labelled practitioner, establishment or unknown."""
    return names.with_entity_type(distinct_values(staged, "full_name"), "full_name", "entity_type", words)


def split_names(staged: DataFrame, words: NameWords) -> DataFrame:
    """Distinct full names split into first and last name."""
    return names.with_split_name(
        distinct_values(staged, "full_name"), "full_name", "first_name", "last_name", words
    )


def tidy_names(staged: DataFrame) -> DataFrame:
    """Distinct first and last names tidied."""
    parts = staged.select(F.explode(F.array("first_name", "last_name")).alias("value"))
    return distinct_values(parts, "value").select(
        "value", names.tidy_name(F.col("value")).alias("tidy")
    )


def scrub_null_tokens(staged: DataFrame, words: NameWords) -> DataFrame:
    """Distinct id, status, civility and email values with null tokens blanked."""
    pairs = per_column_values(staged, ["practitioner_id", "status_text", "civility", "email"])
    return pairs.select(
        "column", "value",
        values.scrub_null_token(F.col("value"), words.get("null_token")).alias("scrubbed"),
    )


def strip_characters(staged: DataFrame) -> DataFrame:
    """Distinct full names and ids without Arabic script and angle brackets."""
    pairs = per_column_values(staged, ["full_name", "practitioner_id"])
    return pairs.select(
        "column", "value",
        F.when(F.col("column") == "practitioner_id", values.strip_arabic(F.col("value"), hyphens=True))
        .otherwise(values.strip_arabic(F.col("value")))
        .alias("stripped"),
    )


def trailing_ids(staged: DataFrame) -> DataFrame:
    """Distinct profile URLs with the id from their last dash token."""
    return distinct_values(staged, "profile_url").select(
        "profile_url", values.trailing_id(F.col("profile_url")).alias("trailing_id")
    )


def recode_status(staged: DataFrame) -> DataFrame:
    """Every staged row with its recoded status."""
    return staged.select(
        "sheet", "page_no", "pos", "practitioner_id", "status_text",
        values.recoded_status(F.col("sheet"), F.col("status_text")).alias("status"),
    )


def detect_cities(staged: DataFrame, rules: CityRules) -> DataFrame:
    """Distinct addresses with the first listed city they contain."""
    return distinct_values(staged, "address").select(
        "address", places.detect_city(F.col("address"), rules).alias("city")
    )


def classify_specialties(staged: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Distinct specialty texts with their category."""
    return distinct_values(staged, "specialty_text").select(
        "specialty_text", places.classify_specialty(F.col("specialty_text"), rules).alias("category")
    )


def dial_prefixes(staged: DataFrame, rules: CityRules) -> DataFrame:
    """Distinct city texts with their dialling prefix."""
    return staged.select("city_text").distinct().select(
        "city_text", places.dial_prefix(F.col("city_text"), rules).alias("prefix")
    )


def normalize_cities(staged: DataFrame, rules: CityRules) -> DataFrame:
    """Distinct city texts normalised."""
    return distinct_values(staged, "city_text").select(
        "city_text", places.normalize_city(F.col("city_text"), rules).alias("city")
    )


def normalize_phones(staged: DataFrame, rules: CityRules) -> DataFrame:
    """Distinct (phone, city) pairs with every number prefixed."""
    pairs = staged.where(F.col("phone_text").isNotNull()).select("phone_text", "city_text").distinct()
    return pairs.select(
        "phone_text", "city_text",
        places.normalize_phones(F.col("phone_text"), places.dial_prefix(F.col("city_text"), rules)).alias("phones"),
    )


def normalize_single_phones(staged: DataFrame) -> DataFrame:
    """Distinct Docdialy phone cells repaired as one number."""
    docdialy = staged.where(F.col("sheet").startswith("docdialy"))
    return distinct_values(docdialy, "phone_text").select(
        "phone_text", places.normalize_single_phone(F.col("phone_text")).alias("phone")
    )


def normalize_languages(staged: DataFrame) -> DataFrame:
    """Distinct language lists rendered as text."""
    return distinct_values(staged, "languages").select(
        "languages", values.languages_text(F.col("languages")).alias("text")
    )


def normalize_genders(staged: DataFrame) -> DataFrame:
    """Distinct (platform, gender text) pairs normalised."""
    pairs = staged.where(F.col("gender_text").isNotNull()).select(
        values.sheet_platform(F.col("sheet")).alias("platform"), "gender_text"
    ).distinct()
    return pairs.select(
        "platform", "gender_text",
        values.gender_text(F.col("platform"), F.col("gender_text")).alias("gender"),
    )


def parse_timestamps(staged: DataFrame) -> DataFrame:
    """Distinct date texts of two columns parsed to wall-clock timestamps."""
    pairs = per_column_values(staged, ["birth_date_text", "last_login_text"])
    return pairs.select("column", "value", values.parse_iso_timestamp(F.col("value")).alias("ts"))


def split_loadable(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows a load can use (non-blank practitioner id) and the rest with a
    reason, for the quarantine."""
    bad = is_blank(F.col("practitioner_id"))
    kept = staged.where(~bad)
    rejected = staged.where(bad).withColumn(
        "reason",
        F.when(F.col("practitioner_id").isNull(), F.lit("null_practitioner_id")).otherwise(
            F.lit("blank_practitioner_id")
        ),
    )
    return kept, rejected


def select_load_scope(staged: DataFrame, history: DataFrame, full: bool = False) -> DataFrame:
    """Rows a load keeps: every row on a platform's first load (no history
    row of that platform, compared ignoring case), only engaged rows on
    later loads, every row when ``full``."""

    rows = staged.select(
        "sheet", "page_no", "pos", "practitioner_id",
        values.load_status(F.col("status_text")).alias("status"),
        F.lower(values.sheet_platform(F.col("sheet"))).alias("_platform"),
    )
    if full:
        return rows.drop("_platform")
    seen = history.select(F.lower(F.col("platform.label")).alias("_platform")).distinct().withColumn(
        "_seen", F.lit(True)
    )
    joined = rows.join(seen, "_platform", "left")
    keep = F.col("_seen").isNull() | F.col("status").isin("Actif", "Passif")
    return joined.where(keep).select("sheet", "page_no", "pos", "practitioner_id", "status")


def unify_schema(staged: DataFrame, snapshot_ts: str) -> DataFrame:
    """Conform staged rows of every platform to the sixteen canonical
    columns (dimension columns still as text), stamping the run time."""
    platform = values.sheet_platform(F.col("sheet"))
    platform = F.concat(F.upper(F.substring(platform, 1, 1)), F.substring(platform, 2, 1 << 30))

    def text(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    return staged.select(
        text("practitioner_id").alias("practitioner_id"),
        text("status_text").alias("status"),
        text("first_name").alias("first_name"),
        text("last_name").alias("last_name"),
        text("gender_text").alias("gender"),
        text("specialty_text").alias("specialty"),
        text("city_text").alias("city"),
        values.parse_iso_timestamp(F.col("birth_date_text")).alias("birth_date"),
        text("phone_text").alias("phone"),
        text("whatsapp_text").alias("whatsapp"),
        text("landline_text").alias("landline"),
        text("email").alias("email"),
        F.when(platform == "Nabady", F.lit(45)).cast("int").alias("activity_window_days"),
        values.parse_iso_timestamp(F.col("last_login_text")).alias("last_login"),
        F.lit(snapshot_ts).cast("timestamp_ntz").alias("snapshot_ts"),
        platform.alias("platform"),
    )


def stop_token_names(staged: DataFrame) -> DataFrame:
    """Distinct full names without the stop tokens 'dr', 'docteur' and '.'."""
    return distinct_values(staged, "full_name").select(
        "full_name", names.drop_stop_tokens(F.col("full_name")).alias("name")
    )


def fill_blanks(df: DataFrame) -> DataFrame:
    """Missing text becomes '' before storing; other types keep NULL."""
    text_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.na.fill("", subset=text_columns)
