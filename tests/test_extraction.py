"""Extraction round trips: pages and payloads rendered by the test from
known values are extracted back to those values.  All names, numbers and
hosts below are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from docsnap.schemas import RESPONSES
from docsnap.sources import pages as html_pages
from docsnap.sources import responses as rs

RUN = dt.datetime(2025, 8, 15, 0, 0, 0)
LATER = dt.datetime(2025, 8, 16, 0, 0, 0)


def _resp(rid, platform, kind, url, body, status=200, page_no=None, entity_id=None, fetched=RUN):
    return (rid, RUN, platform, kind, url, entity_id, page_no, status, body, fetched)


MED_LISTING = """<html><body><script>var x = "<div class='card-doctor-block'>";</script>
<div class="card-doctor-block"><a href="https://med.example/medecin/dr-sara-exemple-42/">
<span class="list__label--name"> Dr Sara Exemple </span></a>
<span class="list__label--spee">Cardiologue</span><span class="list__label--adr">1 Rue X, Rabat</span>
<div class="list__acts"><a class="tagcloud">ECG</a><a class="tagcloud"> Holter </a></div>
<a class="button__rdv">Voir fiche</a></div>
<div class="card-doctor-block"><span class="list__label--name">Sans Lien</span></div>
<div class="card-doctor-block"><a href="/m/dr-x-7--/">x</a><p>unclosed
"""

MED_PROFILE = """<html><body><a class="calltel"><span>06 00 00 00 01</span><span>0500000002</span></a>
<a class="callwhatsapp"><span>0600000001</span></a>
<h3>Qualification professionnelle</h3><p>Doctorat <b>Faculté</b></p>
<h3>Langues parlées :</h3><div>Français<br>Arabe</div></body></html>"""

DABADOC_LISTING = """<div class="search_doc_row"><a href="/fr/medecin/dr-a-1">A</a>
<div class="result-box rounded" id="doctor-1"><img alt="Dr A, Cardiologue, Rabat" data-src="https://img.example/1.jpg">
<p>x</div><div class="availabilities-box"></div></div>
<div class="search_doc_row"><a href="//cdn.dabadoc.example/fr/b-2">B</a>
<div class="result-box rounded" id="doctor-2"></div><span>Prendre RDV en Video</span></div>
<div class="search_doc_row"><div class="result-box rounded extra" id="doctor-3"></div>
<a class="btn btn-success mt-1 text-white" href="x-3">RDV</a></div>
<div class="search_doc_row"><div class="no-appointments-msg">Pas de RDV</div></div>"""

DABADOC_PROFILE = """<div class="card-text"> 1 Rue X, <span>Rabat</span> </div>
<a class="badge badge-secondary p-2 mb-1">ECG</a><a class="badge badge-secondary p-2 mb-1"> </a>
<ul><li><i class="fa fa-circle"></i> Doctorat </li><li><i class="fa fa-circle"></i></li></ul>
<a id="phone-number-btn" href="tel:0600000001">Afficher</a>
<i class="fa fa-language"></i><div class="card-text"> Français, Arabe </div>"""

NABADY = json.dumps({"data": [
    {"0": {"praticien": {"id": "aaa", "civilite": "Dr.", "firstname": "Sara", "lastname": "X",
                         "email": " s@x.example ", "sexe": "femme", "tel": "0600000001", "fix": "0500000001",
                         "ville": {"id": "2", "name": "Rabat"},
                         "centreSoinSpecialiteUsers": [{"specialite": {"name": "A"}}, {"specialite": {"name": "B"}}],
                         "langue": [{"langue": "Français"}, {"langue": " "}], "dateNaissance": "1980-01-02T00:00:00",
                         "lastcnx": "2025-07-01T00:00:00+01:00"}}},
    {},
    {"0": {"praticien": {"id": "bbb", "lastcnx": None}}},
    {"0": {"praticien": {"id": "ccc", "lastcnx": "2025-06-30T23:59:59+00:00"}}},
    {"0": {"praticien": {"id": "ddd", "lastcnx": "garbage"}}},
    {"0": {"praticien": {"id": "eee"}}},
    {"0": {"praticien": {"id": None, "lastcnx": "2025-08-01T00:00:00"}}},
    {"0": {"praticien": "not an object"}},
]})

DOCDIALY = json.dumps({"data": {"data": [
    {"id": 7, "first_name": "A", "name": "Dr A", "is_docdialy_doctor": True, "email": " a@x.example ",
     "specialities": [{"name": "Cardiologue"}, {"name": "Autre"}]},
    {"id": None, "is_docdialy_doctor": "true", "phone": None},
    {"id": 9, "is_docdialy_doctor": False, "specialities": []},
]}})


def _responses(spark):
    rows = [
        _resp(1, "Med", "listing", "https://med.example/p1", MED_LISTING, page_no=1),
        _resp(2, "Med", "listing", "https://med.example/p1", MED_LISTING, page_no=1, fetched=LATER),
        _resp(3, "Med", "listing", "https://med.example/p2", "<html><body>rien</body></html>", page_no=2),
        _resp(4, "Med", "profile", "https://med.example/medecin/dr-sara-exemple-42/", MED_PROFILE),
        _resp(5, "Med", "listing", "https://med.example/p3", "", page_no=3),
        _resp(6, "Med", "listing", "https://med.example/p4", "oops", status=503, page_no=4),
        _resp(7, "Dabadoc", "listing", "https://www.dabadoc.example/p1", DABADOC_LISTING, page_no=1),
        _resp(8, "Dabadoc", "profile", "https://www.dabadoc.example/fr/medecin/dr-a-1", DABADOC_PROFILE),
        _resp(9, "Nabady", "listing", "https://nabady.example/p1", NABADY, page_no=1),
        _resp(10, "Nabady", "listing", "https://nabady.example/p2", "{not json", page_no=2),
        _resp(11, "Docdialy", "listing", "https://docdialy.example/p1", DOCDIALY, page_no=1),
        _resp(12, "Docdialy", "certificats", "https://docdialy.example/7/c",
              json.dumps({"data": {"certifications": [{"label": "Doctorat"}, {"label": ""}]}}), entity_id="7"),
        _resp(13, "Docdialy", "profile", "https://docdialy.example/7/p", json.dumps({"data": {"gender": " MALE "}}),
              entity_id="7"),
        _resp(14, "Docdialy", "presentation", "https://docdialy.example/7/t",
              json.dumps({"data": {"presentation": "Ligne 1\nLigne 2 "}}), entity_id="7"),
        _resp(15, "Docdialy", "languages", "https://docdialy.example/7/l", None, status=500, entity_id="7"),
        _resp(16, "Docdialy", "care_acts", "https://docdialy.example/9/a", "{broken", entity_id="9"),
    ]
    return spark.createDataFrame(rows, RESPONSES)


def test_response_triage(spark):
    got = {r.response_id: (r.usable, r.reason) for r in rs.classify(_responses(spark)).collect()}
    assert got[1] == (True, "ok") and got[2] == (False, "duplicate")
    assert got[5] == (False, "blank_body") and got[6] == (False, "http_status")
    assert got[15] == (False, "http_status")


def test_med_cards_and_profiles(spark):
    cards = sorted(rs.med_cards(_responses(spark)).collect(), key=lambda r: (r.response_id, r.pos))
    assert [c.response_id for c in cards] == [1, 1, 1]
    first, no_link, unclosed = cards
    assert (first.practitioner_id, first.full_name, first.specialty_text, first.address) == (
        "42", "Dr Sara Exemple", "Cardiologue", "1 Rue X, Rabat")
    assert (first.care_acts, first.button_text, first.status) == ("ECG, Holter", "Voir fiche", "Fictif")
    assert (no_link.profile_url, no_link.practitioner_id, no_link.status) == ("", "", "Actif")
    assert unclosed.practitioner_id == "7"
    prof = rs.med_profiles(_responses(spark)).first()
    assert (prof.phones, prof.whatsapp) == ("06 00 00 00 01 / 0500000002", "0600000001")
    assert (prof.qualification, prof.languages) == ("Doctorat Faculté", "Français, Arabe")
    empty = rs.empty_listing_pages(_responses(spark), "Med", rs.med_cards(_responses(spark))).collect()
    assert [r.response_id for r in empty] == [3]


def test_dabadoc_cards_and_profiles(spark):
    cards = sorted(rs.dabadoc_cards(_responses(spark)).collect(), key=lambda r: r.pos)
    assert [c.status for c in cards] == ["Actif", "Passif", "Passif", "Fictif"]
    assert [c.practitioner_id for c in cards] == ["1", "2", "", ""]
    assert cards[0].profile_url == "https://www.dabadoc.example/fr/medecin/dr-a-1"
    assert cards[1].profile_url == "https://cdn.dabadoc.example/fr/b-2"
    assert cards[2].profile_url == "https://www.dabadoc.example/x-3"
    assert (cards[0].caption, cards[1].caption, cards[1].photo_url) == (
        "Dr A, Cardiologue, Rabat", "Non trouvé", "Aucune")
    prof = rs.dabadoc_profiles(_responses(spark)).first()
    assert (prof.address, prof.care_acts, prof.diplomas) == ("1 Rue X, Rabat", ["ECG"], ["Doctorat"])
    assert (prof.phone, prof.languages) == ("0600000001", "Français, Arabe")
    captions = spark.createDataFrame([("Dr A, X, Y, Rabat",), ("Dr A, Rabat",)], "c string")
    got = [tuple(r.s) for r in captions.select(rs.split_caption(F.col("c")).alias("s")).collect()]
    assert got == [("Dr A", "X, Y", "Rabat"), ("", "", "")]


def test_nabady_status_from_last_login(spark):
    rows = {r.practitioner_id: r for r in rs.flatten_nabady(_responses(spark)).collect()}
    assert set(rows) == {"aaa", "bbb", "ccc", "ddd", "eee", ""}
    a = rows["aaa"]
    assert (a.status, a.last_login, a.email, a.specialty, a.languages) == (
        "Actif", dt.datetime(2025, 7, 1), "s@x.example", "B", ["Français"])
    assert (a.pos, a.birth_date, a.city, a.activity_window_days) == (1, dt.datetime(1980, 1, 2), "Rabat", 45)
    assert (rows["bbb"].status, rows["bbb"].last_login) == ("Fictif", dt.datetime(1900, 1, 1))
    assert rows["ccc"].status == "Passif"
    assert (rows["ddd"].status, rows["ddd"].last_login) == ("", None)
    assert rows["eee"].status == "" and rows[""].status == "" and rows[""].pos == 7
    types = {(r.field, r.json_type): r.n for r in rs.nabady_field_types(_responses(spark)).collect()}
    assert types[("lastcnx", "null")] == 1 and types[("lastcnx", "string")] == 4
    assert types[("id", "null")] == 1 and types[("ville", "object")] == 1


def test_docdialy_listing_and_details(spark):
    rows = sorted(rs.flatten_docdialy(_responses(spark)).collect(), key=lambda r: r.pos)
    assert [(r.practitioner_id, r.status, r.specialty) for r in rows] == [
        ("7", "Actif", "Cardiologue"), ("", "Fictif", ""), ("9", "Fictif", "")]
    assert rows[0].email == "a@x.example"
    det = {r.entity_id: r for r in rs.docdialy_details(_responses(spark)).collect()}
    assert (det["7"].certifications, det["7"].languages, det["7"].gender, det["7"].presentation) == (
        ["Doctorat"], [], "Homme", "Ligne 1 Ligne 2")
    assert (det["9"].care_acts, det["9"].presentation) == ([], "")
    enriched = {r.practitioner_id: r for r in rs.enrich_with_details(
        rs.flatten_docdialy(_responses(spark)), rs.docdialy_details(_responses(spark))).collect()}
    assert enriched[""].certifications == [] and enriched["7"].gender == "Homme"


def test_dedup_first_seen_ignores_arrival_order(spark):
    rows = [(3, RUN, 2, 1, "x"), (1, RUN, 1, 5, "x"), (2, RUN, 1, 2, "x"), (4, RUN, None, 1, "x"),
            (5, RUN, None, 1, "y"), (6, RUN, 3, 1, "y"), (7, RUN, 1, 1, "")]
    df = spark.createDataFrame(rows, "response_id bigint, run_ts timestamp_ntz, page_no int, pos int, practitioner_id string")
    for parts in (1, 3):
        got = {r.practitioner_id: (r.response_id, r.page_no, r.pos)
               for r in rs.dedup_first_seen(df.repartition(parts)).collect()}
        assert got == {"x": (2, 1, 2), "y": (6, 3, 1), "": (7, 1, 1)}


def test_profiles_are_attached_to_cards(spark):
    got = {(r.response_id, r.pos): (r.platform, r.has_profile, r.phone, r.whatsapp)
           for r in rs.enrich_with_profiles(_responses(spark)).collect()}
    assert got[1, 1] == ("Med", True, "06 00 00 00 01 / 0500000002", "0600000001")
    assert got[7, 1] == ("Dabadoc", True, "0600000001", "")
    assert {k: v for k, v in got.items() if k not in [(1, 1), (7, 1)]} == {
        (1, 2): ("Med", False, "", ""), (1, 3): ("Med", False, "", ""),
        (7, 2): ("Dabadoc", False, "", ""), (7, 3): ("Dabadoc", False, "", ""), (7, 4): ("Dabadoc", False, "", "")}


def test_bodies_read_once_give_the_same_records(spark):
    """Also where the copy that counts holds no record and a later one does."""
    late = [_resp(20, "Med", "listing", "https://med.example/p2", MED_LISTING, page_no=2, fetched=LATER),
            _resp(21, "Nabady", "listing", "https://nabady.example/p2", NABADY, page_no=2, fetched=LATER)]
    responses = _responses(spark).unionByName(spark.createDataFrame(late, RESPONSES))
    read = rs.read_bodies(responses)
    assert "body" not in read.columns
    for extract in (rs.med_cards, rs.med_profiles, rs.dabadoc_cards, rs.dabadoc_profiles,
                    rs.flatten_nabady, rs.flatten_docdialy, rs.docdialy_details):
        once = rows_of(extract(read, assume_counted=True))
        assert once and once == rows_of(extract(responses)), extract.__name__


def test_generic_pages_never_fail(spark, small_dir):
    """Raw web pages with unclosed tags and markup in scripts parse without
    errors with every page parser."""
    pages = spark.read.parquet(os.path.join(small_dir, "pages.parquet")).select("html").collect()
    for row in pages:
        html = row.html or ""
        for parse in html_pages.PAGE_PARSERS.values():
            parse(html)


def test_tree_follows_html5_on_broken_markup():
    from docsnap.sources import html_tree as ht
    root = ht.parse('<div class="a"/><span>x</span><p>one<div>two</div><ul><li>a<li>b</ul>'
                    "<script>if (a < b) { '<div class=a>' }</script><img src=x><b>open")
    a = root.find(ht.has_class("a"))
    assert [c.tag for c in a.children if isinstance(c, ht.Node)][:2] == ["span", "p"]
    p = root.find(ht.tag_is("p"))
    assert p.text() == "one"
    assert [li.text() for li in root.find_all(ht.tag_is("li"))] == ["a", "b"]
    assert len(root.find_all(ht.has_class("a"))) == 1
    assert root.find(ht.tag_is("b")).text() == "open"


def test_broken_links_and_declarations_lose_no_card():
    from docsnap.sources.pages import dabadoc_cards

    # A page made up for this test: one link is no URL, one declaration is odd.
    row = '<div class="search_doc_row"><a href="{}">x</a></div>'
    cards = dabadoc_cards(row.format("/a") + "<![foo[x]]>" + row.format("//[x/") + row.format("/b"))
    assert [c["profile_url"] for c in cards] == ["https://www.dabadoc.example/a", "//[x/", "https://www.dabadoc.example/b"]
