"""Explicit schemas of every table the jobs read or write.

Schemas are never inferred: history partitions, staged sheets and responses
are always read with the types below so that timestamps stay wall-clock
(``timestamp_ntz``) and partition values keep their declared types.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DIMENSION = StructType(
    [StructField("id", StringType()), StructField("label", StringType())]
)

# The five dimension columns of a stored listing, with the field name and id
# prefix used to hash new ids (the field names are the historical French ones).
DIMENSIONS = {
    "status": ("Statut", "sta"),
    "gender": ("Sexe", "sex"),
    "specialty": ("Spécialité", "spe"),
    "city": ("Ville", "vil"),
    "platform": ("Plateforme", "plt"),
}

LISTING = StructType(
    [
        StructField("practitioner_id", StringType()),
        StructField("status", DIMENSION),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("gender", DIMENSION),
        StructField("specialty", DIMENSION),
        StructField("city", DIMENSION),
        StructField("birth_date", TimestampNTZType()),
        StructField("phone", StringType()),
        StructField("whatsapp", StringType()),
        StructField("landline", StringType()),
        StructField("email", StringType()),
        StructField("activity_window_days", IntegerType()),
        StructField("last_login", TimestampNTZType()),
        StructField("snapshot_ts", TimestampNTZType()),
        StructField("platform", DIMENSION),
    ]
)

LISTING_COLUMNS = [f.name for f in LISTING.fields]

# Fields compared between two states of a listing (everything but the key
# columns and the snapshot time).
COMPARED_FIELDS = [
    "status",
    "first_name",
    "last_name",
    "gender",
    "specialty",
    "city",
    "birth_date",
    "phone",
    "whatsapp",
    "landline",
    "email",
    "activity_window_days",
    "last_login",
]

RESPONSES = StructType(
    [
        StructField("response_id", LongType()),
        StructField("run_ts", TimestampNTZType()),
        StructField("platform", StringType()),
        StructField("kind", StringType()),
        StructField("url", StringType()),
        StructField("entity_id", StringType()),
        StructField("page_no", IntegerType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
        StructField("fetched_at", TimestampNTZType()),
    ]
)

_STAGED_TEXT = [
    "practitioner_id",
    "status_text",
    "civility",
    "full_name",
    "first_name",
    "last_name",
    "gender_text",
    "birth_date_text",
    "specialty_text",
    "address",
    "city_text",
    "phone_text",
    "whatsapp_text",
    "landline_text",
    "email",
]

STAGED_ROWS = StructType(
    [
        StructField("sheet", StringType()),
        StructField("page_no", IntegerType()),
        StructField("pos", IntegerType()),
    ]
    + [StructField(c, StringType()) for c in _STAGED_TEXT]
    + [
        StructField("languages", ArrayType(StringType())),
        StructField("care_acts", ArrayType(StringType())),
        StructField("diplomas", ArrayType(StringType())),
        StructField("profile_url", StringType()),
        StructField("presentation", StringType()),
        StructField("last_login_text", StringType()),
    ]
)

SPECIALTY_RULES = StructType(
    [
        StructField("priority", IntegerType()),
        StructField("keyword", StringType()),
        StructField("category", StringType()),
    ]
)

CITY_RULES = StructType(
    [
        StructField("rule_kind", StringType()),
        StructField("priority", IntegerType()),
        StructField("pattern", StringType()),
        StructField("value", StringType()),
    ]
)

NAME_WORDS = StructType(
    [
        StructField("word_kind", StringType()),
        StructField("word", StringType()),
        StructField("priority", IntegerType()),
    ]
)

CRAWL_RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("run_ts", TimestampNTZType()),
        StructField("platform", StringType()),
        StructField("scope", StringType()),
        StructField("state", StringType()),
        StructField("started_at", TimestampNTZType()),
        StructField("finished_at", TimestampNTZType()),
    ]
)

TABLE_SCHEMAS = {
    "listing_history": LISTING,
    "responses": RESPONSES,
    "archived_responses": RESPONSES,
    "staged_rows": STAGED_ROWS,
    "specialty_rules": SPECIALTY_RULES,
    "city_rules": CITY_RULES,
    "name_words": NAME_WORDS,
    "crawl_runs": CRAWL_RUNS,
}

CHANGELOG = StructType(
    [
        StructField("change_type", StringType()),
        StructField("platform_id", StringType()),
        StructField("practitioner_id", StringType()),
        StructField("changed_fields", StringType()),
    ]
)

BOOLEAN = BooleanType()
