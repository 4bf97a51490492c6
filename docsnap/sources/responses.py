"""Landed HTTP responses: triage, and extraction of the JSON payloads.

A response *counts* when its status is 200, its body is not blank, and it
is the earliest copy (by ``fetched_at``, then ``response_id``) of its
(run, url).  The winners are chosen on narrow columns; bodies are only read
where they are parsed, and parsed records - far smaller than the bodies -
are matched back to the winners, so bodies never move through a shuffle.
A job that needs several kinds of records starts from :func:`read_bodies`,
which reads every body once for all of them.

JSON payloads are parsed with ``try_parse_json`` into variants, which keeps
the difference between a JSON ``null`` and an absent key and turns a body
that is not JSON into a null instead of a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsnap.functions.text import is_blank, py_strip
from docsnap.functions.values import parse_iso_timestamp
from docsnap.operators.matching import left_join_matchable
from docsnap.session import scratch_folder
from docsnap.sources import pages as html_pages

NEVER_LOGGED_IN = "1900-01-01 00:00:00"
ACTIVITY_WINDOW_DAYS = 45


def usable_flag(responses: DataFrame) -> Column:
    """Status 200 and a non-blank body."""
    return (F.col("http_status") == 200) & ~is_blank(F.col("body"))


def counted_ids(responses: DataFrame) -> DataFrame:
    """``response_id`` of every counted response (narrow)."""
    return _earliest(responses.where(usable_flag(responses)))


def _earliest(usable: DataFrame) -> DataFrame:
    first = usable.groupBy("run_ts", "url").agg(F.min(F.struct("fetched_at", "response_id")).alias("k"))
    return first.select(F.col("k.response_id").alias("response_id"))


def classify(responses: DataFrame) -> DataFrame:
    """One row per response: usable, and the reason ('http_status',
    'blank_body', 'duplicate' or 'ok')."""
    narrow = responses.select(
        "response_id", "run_ts", "platform", "kind", "url", "fetched_at",
        (F.col("http_status") != 200).alias("_bad_status"),
        is_blank(F.col("body")).alias("_blank"),
    )
    good = narrow.where(~F.col("_bad_status") & ~F.col("_blank"))
    winners = good.groupBy("run_ts", "url").agg(
        F.min(F.struct("fetched_at", "response_id")).alias("k")
    ).select(F.col("k.response_id").alias("response_id"), F.lit(True).alias("_winner"))
    joined = narrow.join(winners, "response_id", "left")
    reason = (
        F.when(F.col("_bad_status"), "http_status")
        .when(F.col("_blank"), "blank_body")
        .when(F.col("_winner").isNull(), "duplicate")
        .otherwise("ok")
    )
    return joined.select(
        "response_id", "run_ts", "platform", "kind", "url",
        F.coalesce(F.col("_winner"), F.lit(False)).alias("usable"),
        reason.alias("reason"),
    )


def _with_content(responses: DataFrame) -> DataFrame:
    """Usable responses (copies included) with what their bodies say instead
    of the bodies: ``records``, the JSON list of the records on an HTML page,
    and ``payload``, the JSON of the other responses as a variant."""
    page = F.concat_ws(" ", "platform", "kind").isin(list(html_pages.PAGE_PARSERS))
    return responses.where(usable_flag(responses)).withColumns({
        "records": html_pages.page_records(F.col("platform"), F.col("kind"), F.col("body")),
        "payload": F.try_parse_json(F.when(~page, F.col("body"))),
    }).drop("body")


def read_bodies(responses: DataFrame) -> DataFrame:
    """The counted responses with what their bodies say instead of the bodies.

    Every body is read and parsed once, and the result is stored in the shared
    checkpoint folder.  All extractors accept it with ``assume_counted=True``.
    Copies are dropped afterwards, on the narrow columns of the stored rows."""
    spark = responses.sparkSession
    path = scratch_folder(spark, "read_bodies")
    read = _with_content(responses)
    read.write.parquet(path)
    stored = spark.read.schema(read.schema).parquet(path)
    return stored.join(_earliest(stored), "response_id", "left_semi")


def _candidates(responses: DataFrame, platform: str, kinds: list[str]) -> DataFrame:
    """Usable responses of a platform and kinds with their content (duplicates
    included; they are dropped after parsing)."""
    rows = responses.where((F.col("platform") == platform) & F.col("kind").isin(kinds))
    return _with_content(rows) if "body" in rows.columns else rows


def keep_counted(parsed: DataFrame, responses: DataFrame, assume_counted: bool = False) -> DataFrame:
    """Drop records parsed from responses that do not count.  With
    ``assume_counted`` the input is already one counted copy per (run, url)
    - the bronze table the ingestion stream keeps - and nothing is dropped,
    which saves a second read of the bodies."""
    if assume_counted:
        return parsed
    return parsed.join(counted_ids(responses), "response_id", "left_semi")


def _s(v: Column, path: str) -> Column:
    """A JSON string field as text: null or missing give ''."""
    return F.coalesce(F.try_variant_get(v, path, "string"), F.lit(""))


# ---------------------------------------------------------------- Nabady


def nabady_records(responses: DataFrame, assume_counted: bool = False) -> DataFrame:
    """Practitioner objects of counted Nabady listing pages with their array
    position; bodies that are not JSON give no rows."""
    pages = _candidates(responses, "Nabady", ["listing"]).select(
        "response_id", "run_ts", "page_no", F.col("payload").alias("v")
    )
    pages = keep_counted(pages.where(F.col("v").isNotNull()), responses, assume_counted)
    items = pages.select(
        "response_id", "run_ts", "page_no",
        F.posexplode(F.try_variant_get("v", "$.data", "array<variant>")).alias("i", "e"),
    )
    recs = items.select(
        "response_id", "run_ts", "page_no", (F.col("i") + 1).cast("int").alias("pos"),
        F.try_variant_get("e", "$.0.praticien", "variant").alias("p"),
    )
    return recs.where(F.schema_of_variant("p").startswith("OBJECT"))


def _offset_time(text: Column) -> Column:
    pattern = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})\z"
    wall = F.concat(F.regexp_extract(text, pattern, 1), F.lit(" "), F.regexp_extract(text, pattern, 2))
    return F.when(text.rlike(pattern), wall.try_cast("timestamp_ntz"))


def flatten_nabady(responses: DataFrame, assume_counted: bool = False) -> DataFrame:
    """One typed record per Nabady practitioner, with the status derived
    from the last login: never logged in (JSON null) is Fictif, a login
    within the 45 days before the run is Actif, an older one Passif, and an
    absent or unreadable login gives no status."""
    recs = nabady_records(responses, assume_counted)
    p = F.col("p")
    lastcnx = F.try_variant_get(p, "$.lastcnx", "variant")
    is_null = lastcnx.isNotNull() & F.is_variant_null(lastcnx)
    login = _offset_time(F.try_variant_get(p, "$.lastcnx", "string"))
    cutoff = F.col("run_ts") - F.make_dt_interval(F.lit(ACTIVITY_WINDOW_DAYS))
    specialties = F.try_variant_get(p, "$.centreSoinSpecialiteUsers", "array<variant>")
    langs = F.try_variant_get(p, "$.langue", "array<variant>")
    return recs.select(
        "response_id", "run_ts", "page_no", "pos",
        _s(p, "$.id").alias("practitioner_id"),
        _s(p, "$.civilite").alias("civility"),
        _s(p, "$.firstname").alias("first_name"),
        _s(p, "$.lastname").alias("last_name"),
        _s(p, "$.sexe").alias("gender"),
        _s(p, "$.tel").alias("phone"),
        _s(p, "$.fix").alias("landline"),
        py_strip(_s(p, "$.email")).alias("email"),
        _s(p, "$.ville.name").alias("city"),
        F.coalesce(
            F.try_variant_get(F.try_element_at(specialties, F.lit(-1)), "$.specialite.name", "string"),
            F.lit(""),
        ).alias("specialty"),
        F.coalesce(
            F.filter(
                F.transform(langs, lambda x: F.try_variant_get(x, "$.langue", "string")),
                lambda s: s.isNotNull() & (py_strip(s) != ""),
            ),
            F.array().cast("array<string>"),
        ).alias("languages"),
        parse_iso_timestamp(F.try_variant_get(p, "$.dateNaissance", "string")).alias("birth_date"),
        F.lit(ACTIVITY_WINDOW_DAYS).cast("int").alias("activity_window_days"),
        F.when(is_null, F.lit(NEVER_LOGGED_IN).cast("timestamp_ntz"))
        .otherwise(login).alias("last_login"),
        F.when(is_null, F.lit("Fictif"))
        .when(login.isNull(), F.lit(""))
        .when(login >= cutoff, F.lit("Actif"))
        .otherwise(F.lit("Passif")).alias("status"),
    )


def nabady_field_types(responses: DataFrame, assume_counted: bool = False) -> DataFrame:
    """Runtime JSON type of every top-level field of Nabady practitioner
    objects, counted."""
    recs = nabady_records(responses, assume_counted).select("p")
    fields = recs.select(
        F.explode(F.try_variant_get("p", "$", "map<string,variant>")).alias("key", "value")
    )
    t = F.schema_of_variant("value")
    json_type = (
        F.when(t == "VOID", "null")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("number")
    )
    return fields.groupBy(F.col("key").alias("field"), json_type.alias("json_type")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )


def dedup_first_seen(nabady: DataFrame) -> DataFrame:
    """First occurrence of each practitioner per run in page order (least
    page, position, response id; a missing page sorts last).  The minimum
    combines map-side, so even one id holding many rows is reduced before
    the shuffle."""
    key = F.struct(
        F.col("page_no").isNull().alias("_late"), "page_no", "pos", "response_id"
    )
    first = nabady.groupBy("run_ts", "practitioner_id").agg(F.min(key).alias("k"))
    return first.select(
        "run_ts", "practitioner_id",
        F.col("k.response_id").alias("response_id"),
        F.col("k.page_no").alias("page_no"),
        F.col("k.pos").alias("pos"),
    )


# ---------------------------------------------------------------- Docdialy


def flatten_docdialy(responses: DataFrame, assume_counted: bool = False) -> DataFrame:
    """One record per practitioner of counted Docdialy listing pages; the
    membership flag gives Actif, anything else Fictif."""
    pages = _candidates(responses, "Docdialy", ["listing"]).select(
        "response_id", "run_ts", "page_no", F.col("payload").alias("v")
    )
    pages = keep_counted(pages.where(F.col("v").isNotNull()), responses, assume_counted)
    items = pages.select(
        "response_id", "run_ts", "page_no",
        F.posexplode(F.try_variant_get("v", "$.data.data", "array<variant>")).alias("i", "d"),
    )
    d = F.col("d")
    specialities = F.try_variant_get(d, "$.specialities", "array<variant>")
    return items.select(
        "response_id", "run_ts", "page_no", (F.col("i") + 1).cast("int").alias("pos"),
        _s(d, "$.id").alias("practitioner_id"),
        _s(d, "$.first_name").alias("first_name"),
        _s(d, "$.last_name").alias("last_name"),
        _s(d, "$.name").alias("full_name"),
        _s(d, "$.professional_status").alias("professional_status"),
        py_strip(_s(d, "$.email")).alias("email"),
        _s(d, "$.phone").alias("phone"),
        _s(d, "$.city").alias("city"),
        _s(d, "$.address").alias("address"),
        _s(d, "$.slug").alias("slug"),
        F.coalesce(
            F.try_variant_get(F.try_element_at(specialities, F.lit(1)), "$.name", "string"), F.lit("")
        ).alias("specialty"),
        F.when(
            F.try_variant_get(d, "$.is_docdialy_doctor", "boolean").eqNullSafe(True)
            & (F.schema_of_variant(F.try_variant_get(d, "$.is_docdialy_doctor", "variant")) == "BOOLEAN"),
            F.lit("Actif"),
        ).otherwise(F.lit("Fictif")).alias("status"),
    )


DETAIL_KINDS = ["certificats", "languages", "care_acts", "presentation", "profile"]


def _labels(v: Column, path: str, field: str) -> Column:
    items = F.try_variant_get(v, path, "array<variant>")
    texts = F.transform(items, lambda x: F.try_variant_get(x, f"$.{field}", "string"))
    return F.filter(texts, lambda s: s.isNotNull() & (py_strip(s) != ""))


def docdialy_details(responses: DataFrame, assume_counted: bool = False) -> DataFrame:
    """One row per (run, practitioner) with any counted detail payload:
    certifications, languages, care acts, presentation and gender.  Each
    kind is read from its own payload; a missing or unreadable one gives an
    empty list or ''."""
    payloads = _candidates(responses, "Docdialy", DETAIL_KINDS).where(
        F.col("entity_id").isNotNull()
    ).select("response_id", "run_ts", "entity_id", "kind", F.col("payload").alias("v"))
    payloads = keep_counted(payloads, responses, assume_counted)
    v = F.col("v")
    gender = F.lower(py_strip(F.try_variant_get(v, "$.data.gender", "string")))
    values = payloads.select(
        "response_id", "run_ts", "entity_id", "kind",
        F.when((F.col("kind") == "certificats") & v.isNotNull(),
               _labels(v, "$.data.certifications", "label")).alias("certifications"),
        F.when((F.col("kind") == "languages") & v.isNotNull(),
               _labels(v, "$.data.languages", "label")).alias("languages"),
        F.when((F.col("kind") == "care_acts") & v.isNotNull(),
               _labels(v, "$.data.care_acts", "name")).alias("care_acts"),
        F.when((F.col("kind") == "presentation") & v.isNotNull(),
               py_strip(F.replace(F.try_variant_get(v, "$.data.presentation", "string"),
                                  F.lit("\n"), F.lit(" ")))).alias("presentation"),
        F.when((F.col("kind") == "profile") & v.isNotNull(),
               F.when(gender == "male", "Homme").when(gender == "female", "Femme").otherwise(""))
        .alias("gender"),
    )

    def first(c: str) -> Column:
        return F.min_by(c, F.when(F.col(c).isNotNull(), F.col("response_id")))

    grouped = values.groupBy("run_ts", "entity_id").agg(
        *[first(c).alias(c) for c in ("certifications", "languages", "care_acts", "presentation", "gender")]
    )
    empty = F.array().cast("array<string>")
    return grouped.select(
        "run_ts", "entity_id",
        F.coalesce("certifications", empty).alias("certifications"),
        F.coalesce("languages", empty).alias("languages"),
        F.coalesce("care_acts", empty).alias("care_acts"),
        F.coalesce("presentation", F.lit("")).alias("presentation"),
        F.coalesce("gender", F.lit("")).alias("gender"),
    )


def enrich_with_details(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Attach detail payloads to each listing; listings without details
    keep empty values."""
    d = details.withColumnRenamed("entity_id", "practitioner_id")
    joined = left_join_matchable(
        listings.select("response_id", "pos", "run_ts", "practitioner_id"), d,
        ["run_ts", "practitioner_id"], F.col("practitioner_id") != "",
    )
    empty = F.array().cast("array<string>")
    return joined.select(
        "response_id", "pos", "run_ts", "practitioner_id",
        F.coalesce("certifications", empty).alias("certifications"),
        F.coalesce("languages", empty).alias("languages"),
        F.coalesce("care_acts", empty).alias("care_acts"),
        F.coalesce("presentation", F.lit("")).alias("presentation"),
        F.coalesce("gender", F.lit("")).alias("gender"),
    )


# ---------------------------------------------------------------- HTML

MED_CARD_SCHEMA = (
    "response_id bigint, run_ts timestamp_ntz, page_no int, pos int, profile_url string, "
    "practitioner_id string, full_name string, specialty_text string, address string, "
    "care_acts string, button_text string, status string"
)
MED_PROFILE_SCHEMA = (
    "response_id bigint, run_ts timestamp_ntz, url string, phones string, whatsapp string, "
    "qualification string, languages string"
)
DABADOC_CARD_SCHEMA = (
    "response_id bigint, run_ts timestamp_ntz, page_no int, pos int, href string, "
    "practitioner_id string, profile_url string, caption string, photo_url string, status string"
)
DABADOC_PROFILE_SCHEMA = (
    "response_id bigint, run_ts timestamp_ntz, url string, address string, "
    "care_acts array<string>, diplomas array<string>, phone string, languages string"
)


PAGE_COLUMNS = ["response_id", "run_ts", "page_no", "url"]


def _page_records(responses: DataFrame, platform: str, kind: str, schema: str, assume_counted: bool) -> DataFrame:
    """One row per record on the counted pages of a platform and kind, with the
    columns of ``schema``: those of the page, then those of the record."""
    fields = [f.strip() for f in schema.split(",")]
    names = [f.split(" ")[0] for f in fields]
    own = ", ".join(f for f, name in zip(fields, names, strict=True) if name not in PAGE_COLUMNS)
    pages = _candidates(responses, platform, [kind]).select(*PAGE_COLUMNS, "records")
    found = pages.select(*PAGE_COLUMNS, F.inline(F.from_json("records", f"array<struct<{own}>>")))
    return keep_counted(found.select(*names), responses, assume_counted)


def med_cards(responses: DataFrame, assume_counted: bool = False) -> DataFrame:
    """Med listing cards of counted listing pages."""
    return _page_records(responses, "Med", "listing", MED_CARD_SCHEMA, assume_counted)


def med_profiles(responses: DataFrame, assume_counted: bool = False) -> DataFrame:
    """Fields of counted Med profile pages."""
    return _page_records(responses, "Med", "profile", MED_PROFILE_SCHEMA, assume_counted)


def dabadoc_cards(responses: DataFrame, assume_counted: bool = False) -> DataFrame:
    """Dabadoc search cards of counted listing pages."""
    return _page_records(responses, "Dabadoc", "listing", DABADOC_CARD_SCHEMA, assume_counted)


def dabadoc_profiles(responses: DataFrame, assume_counted: bool = False) -> DataFrame:
    """Fields of counted Dabadoc profile pages."""
    return _page_records(responses, "Dabadoc", "profile", DABADOC_PROFILE_SCHEMA, assume_counted)


def empty_listing_pages(responses: DataFrame, platform: str, cards: DataFrame) -> DataFrame:
    """Counted listing pages of ``platform`` that yielded no card, with a
    reason, for the quarantine."""
    pages = _candidates(responses, platform, ["listing"]).select(
        "response_id", "run_ts", "platform", "url", "page_no"
    )
    pages = keep_counted(pages, responses)
    return pages.join(cards.select("response_id"), "response_id", "left_anti").withColumn(
        "reason", F.lit("no_card")
    )


def split_caption(caption: Column) -> Column:
    """Struct (name, specialty, city) from an image caption 'name, ...,
    city'; fewer than three comma-separated parts give three blanks."""
    parts = F.split(caption, ",")
    n = F.size(parts)
    middle = F.slice(parts, F.lit(2), F.greatest(n - 2, F.lit(0)))
    ok = n >= 3
    return F.struct(
        F.when(ok, py_strip(F.get(parts, 0))).otherwise("").alias("name"),
        F.when(ok, F.array_join(F.transform(middle, py_strip), ", ")).otherwise("").alias("specialty"),
        F.when(ok, py_strip(F.get(parts, n - 1))).otherwise("").alias("city"),
    )


def enrich_with_profiles(responses: DataFrame) -> DataFrame:
    """Med and Dabadoc cards with the phone fields of their profile page;
    a card whose profile is missing or failed is kept with blanks."""
    med = med_cards(responses).select(
        F.lit("Med").alias("platform"), "response_id", "pos", "run_ts", "practitioner_id", "profile_url"
    )
    dab = dabadoc_cards(responses).select(
        F.lit("Dabadoc").alias("platform"), "response_id", "pos", "run_ts", "practitioner_id", "profile_url"
    )
    med_p = med_profiles(responses).select(
        F.lit("Med").alias("platform"), "run_ts", F.col("url").alias("profile_url"),
        F.col("phones").alias("_phone"), F.col("whatsapp").alias("_whatsapp"),
    )
    dab_p = dabadoc_profiles(responses).select(
        F.lit("Dabadoc").alias("platform"), "run_ts", F.col("url").alias("profile_url"),
        F.col("phone").alias("_phone"), F.lit("").alias("_whatsapp"),
    )
    cards = med.unionByName(dab)
    profiles = med_p.unionByName(dab_p).withColumn("_has", F.lit(True))
    joined = left_join_matchable(
        cards, profiles, ["platform", "run_ts", "profile_url"], F.col("profile_url") != ""
    )
    return joined.select(
        "platform", "response_id", "pos", "run_ts", "practitioner_id",
        F.coalesce("_has", F.lit(False)).alias("has_profile"),
        F.coalesce("_phone", F.lit("")).alias("phone"),
        F.coalesce("_whatsapp", F.lit("")).alias("whatsapp"),
    )


# ---------------------------------------------------------------- records

_RAW_TEXT = [
    "practitioner_id", "status_text", "civility", "full_name", "first_name", "last_name", "gender_text",
    "birth_date_text", "specialty_text", "address", "city_text", "phone_text", "whatsapp_text",
    "landline_text", "email",
]


def _raw(df: DataFrame, platform: str, **cols: Column) -> DataFrame:
    """Shape extracted records like staged rows so one cleaning chain serves
    both sources."""
    sheet = F.concat(F.lit(platform.lower() + "_raw_"), F.date_format("run_ts", "yyyy-MM-dd"))
    out = [sheet.alias("sheet"), F.col("run_ts"), F.col("page_no").cast("int").alias("page_no"),
           F.col("pos").cast("int").alias("pos")]
    for c in _RAW_TEXT:
        out.append(cols.get(c, F.lit(None).cast("string")).cast("string").alias(c))
    out += [
        cols.get("languages", F.lit(None).cast("array<string>")).alias("languages"),
        cols.get("care_acts", F.lit(None).cast("array<string>")).alias("care_acts"),
        cols.get("diplomas", F.lit(None).cast("array<string>")).alias("diplomas"),
        cols.get("profile_url", F.lit(None).cast("string")).alias("profile_url"),
        cols.get("presentation", F.lit(None).cast("string")).alias("presentation"),
        cols.get("last_login_text", F.lit(None).cast("string")).alias("last_login_text"),
    ]
    return df.select(*out)


def _text_list(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")).otherwise(F.split(c, ", "))


def directory_records(responses: DataFrame, assume_counted: bool = False) -> DataFrame:
    """Raw directory records of every platform extracted from counted
    responses, with profile and detail pages attached."""
    read = responses if assume_counted else read_bodies(responses)
    med_p = med_profiles(read, True).select(
        "run_ts", F.col("url").alias("profile_url"), F.col("phones").alias("_phones"),
        F.col("whatsapp").alias("_whatsapp"), F.col("languages").alias("_languages"),
    )
    med = left_join_matchable(
        med_cards(read, True), med_p, ["run_ts", "profile_url"], F.col("profile_url") != ""
    )
    med_raw = _raw(
        med, "Med", practitioner_id=F.col("practitioner_id"), status_text=F.col("status"),
        full_name=F.col("full_name"), specialty_text=F.col("specialty_text"), address=F.col("address"),
        phone_text=F.col("_phones"), whatsapp_text=F.col("_whatsapp"),
        languages=_text_list(F.col("_languages")),
        care_acts=_text_list(F.col("care_acts")), profile_url=F.col("profile_url"),
    )
    dab_p = dabadoc_profiles(read, True).select(
        "run_ts", F.col("url").alias("profile_url"), F.col("phone").alias("_phone"),
        F.col("address").alias("_address"), F.col("languages").alias("_languages"),
        F.col("care_acts").alias("_acts"), F.col("diplomas").alias("_diplomas"),
    )
    dab = left_join_matchable(
        dabadoc_cards(read, True), dab_p, ["run_ts", "profile_url"], F.col("profile_url") != ""
    )
    dab = dab.withColumn("_cap", split_caption(F.col("caption")))
    dab_raw = _raw(
        dab, "Dabadoc", practitioner_id=F.col("practitioner_id"), status_text=F.col("status"),
        full_name=F.col("_cap.name"), specialty_text=F.col("_cap.specialty"), city_text=F.col("_cap.city"),
        address=F.col("_address"), phone_text=F.col("_phone"), languages=_text_list(F.col("_languages")),
        care_acts=F.col("_acts"), diplomas=F.col("_diplomas"), profile_url=F.col("profile_url"),
    )
    nab = flatten_nabady(read, True)
    nab_raw = _raw(
        nab, "Nabady", practitioner_id=F.col("practitioner_id"), status_text=F.col("status"),
        civility=F.col("civility"), first_name=F.col("first_name"), last_name=F.col("last_name"),
        gender_text=F.col("gender"), birth_date_text=F.date_format("birth_date", "yyyy-MM-dd HH:mm:ss"),
        specialty_text=F.col("specialty"), city_text=F.col("city"), phone_text=F.col("phone"),
        landline_text=F.col("landline"), email=F.col("email"), languages=F.col("languages"),
        last_login_text=F.date_format("last_login", "yyyy-MM-dd HH:mm:ss"),
    )
    doc = flatten_docdialy(read, True)
    details = docdialy_details(read, True).withColumnRenamed("entity_id", "practitioner_id")
    doc = left_join_matchable(
        doc, details.withColumnRenamed("languages", "_languages"), ["run_ts", "practitioner_id"],
        F.col("practitioner_id") != "",
    )
    doc_raw = _raw(
        doc, "Docdialy", practitioner_id=F.col("practitioner_id"), status_text=F.col("status"),
        full_name=F.col("full_name"), first_name=F.col("first_name"), last_name=F.col("last_name"),
        gender_text=F.col("gender"), specialty_text=F.col("specialty"), address=F.col("address"),
        city_text=F.col("city"), phone_text=F.col("phone"), email=F.col("email"),
        languages=F.col("_languages"), care_acts=F.col("care_acts"), diplomas=F.col("certifications"),
        presentation=F.col("presentation"),
    )
    return med_raw.unionByName(dab_raw).unionByName(nab_raw).unionByName(doc_raw)
