"""Cleaning rules against plain-Python statements of the same rules, on the
distinct values of the staged sheets and on hand-derived cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from docsnap.functions import names, places, rules, text, values


@pytest.fixture(scope="module")
def words(spark, small_dir):
    return rules.load_name_words(spark, small_dir)


@pytest.fixture(scope="module")
def city_rules(spark, small_dir):
    return rules.load_city_rules(spark, small_dir)


@pytest.fixture(scope="module")
def specialty_rules(spark, small_dir):
    return rules.load_specialty_rules(spark, small_dir)


# Names and phone numbers below are made up for the test.
NAME_CASES = [
    # full name, civility, first name, last name (of the cleaned name)
    ("Dr Ahmed Exemple", "Dr", "Ahmed", "Exemple"),
    ("Dr. Sara Exemple", "", "Sara", "Exemple"),
    ("Cabinet Dentaire Dr Sara Exemple", "", "Sara", "Exemple"),
    ("Dr Sara Exemple Clinique Atlas", "Dr", "Sara", "Exemple"),
    ("Centre Atlas Imane Exemple", "", "Imane", "Exemple"),
    ("Clinique Atlas", "", "Clinique", "Atlas"),
    ("Dr Laboratoire Ahmed Exemple", "Dr", "Ahmed", "Exemple"),
    ("fatima zahra exemple", "", "Fatima Zahra", "Exemple"),
    ("Lalla Fatima Zahra Exemple", "", "Lalla Fatima Zahra", "Exemple"),
    ("Moulay Ahmed Exemple", "", "Moulay Ahmed", "Exemple"),
    ("Sara El Exemple", "", "Sara", "El Exemple"),
    ("jean-pierre exemple exemple", "", "Jean Pierre", "Exemple"),
    ("", "", "Inconnu", ""),
]


def test_hand_derived_names(spark, words):
    df = spark.createDataFrame([(c[0],) for c in NAME_CASES], "full_name string")
    df = names.with_clean_name(df, "full_name", "clean", words)
    df = names.with_split_name(df, "clean", "first", "last", words)
    df = df.select(
        "full_name", names.civility(F.col("full_name"), words.get("civility")).alias("civility"),
        names.tidy_name(F.col("first")).alias("first"), names.tidy_name(F.col("last")).alias("last"),
    )
    got = {r.full_name: (r.civility, r.first, r.last) for r in df.collect()}
    for full, civ, first, last in NAME_CASES:
        assert got[full] == (civ, first, last), full


def test_dr_before_establishment_without_given_name_is_null(spark, words):
    df = spark.createDataFrame([("Dr Laboratoire Atlas",), ("Dr.",)], "full_name string")
    out = {r.full_name: r.clean for r in names.with_clean_name(df, "full_name", "clean", words).collect()}
    assert out["Dr Laboratoire Atlas"] is None
    split = names.with_split_name(df, "full_name", "f", "l", words)
    assert {r.full_name: (r.f, r.l) for r in split.collect()}["Dr."] == ("Dr", "")


PHONE_CASES = [
    ("06 00-00-00 01", "Rabat", "+212600000001"),
    ("+212 600000001", "Paris", "+212600000001"),
    ("600000001", "Douala", "+237600000001"),
    ("600000001.0", "Oujda", "+212600000001"),
    ("0500000001 / 0600000002", "Rabat", "+212500000001, +212600000002"),
    ("00212600000001", "Rabat", "+2120212600000001"),
    ("+33100000001", "Paris", "33100000001"),
    ("06.00.00.00.01", "Rabat", ""),
    ("123456", "Rabat", ""),
]


def test_hand_derived_phones(spark, city_rules):
    df = spark.createDataFrame(PHONE_CASES, "phone string, city string, expected string")
    out = df.select(
        "expected",
        places.normalize_phones(F.col("phone"), places.dial_prefix(F.col("city"), city_rules)).alias("got"),
    ).collect()
    for r in out:
        assert r.got == r.expected


def test_hand_derived_places_and_specialties(spark, city_rules, specialty_rules):
    df = spark.createDataFrame(
        [("Cardiologue, Médecin du sport",), ("Chirurgien dentiste",), ("Neurochirurgie",),
         ("Neurologue",), ("ORL",), ("coach sportif",), ("nan",), (None,)],
        "t string",
    )
    got = [r.c for r in df.select(places.classify_specialty(F.col("t"), specialty_rules).alias("c")).collect()]
    assert got == ["Cardiologie", "Chirurgie", "Chirurgie", "Neurologie", "Oto-Rhino-Laryngologie",
                   "Coach Sportif", "", ""]
    addr = spark.createDataFrame(
        [("Avenue de Rabat, Tanger",), ("Avenue de Tanger, Rabat",), ("Centre, Fes",)], "a string"
    )
    assert [r.c for r in addr.select(places.detect_city(F.col("a"), city_rules).alias("c")).collect()] == [
        "Rabat", "Rabat", ""]
    cities = spark.createDataFrame([("MOHAMMEDIA",), ("skhirat",), ("Skhirate",), ("None",)], "c string")
    assert [r.n for r in cities.select(places.normalize_city(F.col("c"), city_rules).alias("n")).collect()] == [
        "Mohammédia", "Skhirate", "Skhirate", ""]


def test_value_repairs(spark):
    df = spark.createDataFrame(
        [("https://directory.example/dr-exemple-123/", "hanane-x@example.org", "2025-07-01T00:00:00+01:00")],
        "u string, e string, ts string",
    )
    r = df.select(
        values.trailing_id(F.col("u")).alias("id"),
        values.scrub_null_token(F.col("e"), ["nan", "none"]).alias("e"),
        values.parse_iso_timestamp(F.col("ts")).cast("string").alias("ts"),
        values.parse_iso_timestamp(F.lit("garbage")).alias("bad"),
    ).first()
    assert (r.id, r.e, r.ts, r.bad) == ("123", "hanane-x@example.org", "2025-07-01 00:00:00", None)


# Names made up for this test, one or more for each case of the cleaning rules.
NAMES = {
    " ": ("Inconnu", "Inconnu"),
    "Cabinet Dentaire Mme Sara Naciri": ("Sara Naciri", "Medecin"),
    "Sara Naciri Mme Cabinet Dentaire": ("Sara Naciri", "Medecin"),
    "Dr Cabinet Youssef Naciri": ("Youssef Naciri", "Medecin"),
    "Dr Cabinet Naciri": (None, "Medecin"),
    "Dr Laser Naciri": ("", "Medecin"),
    "Centre  Atlas Imane Naciri": ("Imane Naciri", "Medecin"),
    "Clinique  Atlas": ("Clinique Atlas", "Etablissement"),
    "Sara  Naciri Psychologue": ("Sara Naciri", "Medecin"),
    "Naciri Dental": ("Naciri", "Medecin"),
}


def test_name_cleaning_cases(spark, words):
    from docsnap.operators import cleaning

    staged = spark.createDataFrame([(n,) for n in NAMES], "full_name string")
    kinds = {r.full_name: r.entity_type for r in cleaning.entity_types(staged, words).collect()}
    assert {r.full_name: (r.clean_name, kinds[r.full_name]) for r in cleaning.clean_names(staged, words).collect()} == NAMES


def test_timestamps_end_with_the_text(spark):
    from pyspark.sql import functions as F

    from docsnap.functions.values import parse_iso_timestamp

    texts = spark.createDataFrame([("2025-07-01",), ("2025-07-01\n",)], "t string")
    assert [r.v is None for r in texts.select(parse_iso_timestamp(F.col("t")).alias("v")).collect()] == [False, True]


def test_dabadoc_names_show_the_arabic_word_for_arabic_as_arabe(spark):
    from docsnap.functions.values import ARABIC_WORD
    from docsnap.operators.directory import _platform_scrub

    columns = ["_platform", "practitioner_id", "status", "civility", "first_name", "last_name", "phone", "whatsapp", "email"]
    rows = [(platform, "1", "Actif", "", f"Nadia {ARABIC_WORD}", "Test", "", "", "") for platform in ("dabadoc", "docdialy")]
    found = {r._platform: r.first_name for r in _platform_scrub(spark.createDataFrame(rows, columns), ["nan"]).collect()}
    assert found == {"dabadoc": "Nadia Arabe", "docdialy": f"Nadia {ARABIC_WORD}"}
