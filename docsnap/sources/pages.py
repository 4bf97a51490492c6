"""Extraction of directory cards and profile pages from landed HTML.

The functions here turn one page body into records; ``page_records`` runs the
right one for each page of a column, so that pages are parsed in parallel, in
place, without moving their bodies through a shuffle.
"""

from __future__ import annotations

import json
import sys
from urllib.parse import urljoin

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from docsnap.sources import html_tree as ht

# The parsers run inside Python workers; ship their code with the task so
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(ht)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DABADOC_ROOT = "https://www.dabadoc.example/"


def _first_text(card: ht.Node, cls: str) -> str:
    node = card.find(ht.has_class(cls))
    return ht.strip(node.text()) if node is not None else ""


def med_trailing_id(href: str) -> str:
    """Practitioner id from a Med profile link: the last dash token of its last
    path segment.
    """
    cut = href.rstrip("/-")
    return cut.rsplit("/", 1)[-1].rsplit("-", 1)[-1]


def med_cards(body: str) -> list[dict]:
    """One record per element of class card-doctor-block, document order."""
    root = ht.parse(body)
    out = []
    for pos, card in enumerate(root.find_all(ht.has_class("card-doctor-block")), start=1):
        link = card.find(lambda n: n.tag == "a" and "href" in n.attrs)
        href = link.get("href") if link is not None else ""
        acts = []
        for box in card.find_all(ht.has_class("list__acts", "div")):
            acts += [ht.strip(a.text()) for a in box.find_all(ht.has_class("tagcloud", "a"))]
        button = card.find(ht.has_class("button__rdv", "a"))
        button_text = ht.strip(button.text()) if button is not None else ""
        out.append(
            {
                "pos": pos,
                "profile_url": href,
                "practitioner_id": med_trailing_id(href) if href else "",
                "full_name": _first_text(card, "list__label--name"),
                "specialty_text": _first_text(card, "list__label--spee"),
                "address": _first_text(card, "list__label--adr"),
                "care_acts": ", ".join(acts),
                "button_text": button_text,
                "status": "Fictif" if "voir fiche" in button_text.lower() else "Actif",
            }
        )
    return out


def _spans_joined(root: ht.Node, cls: str) -> str:
    texts = []
    for a in root.find_all(ht.has_class(cls, "a")):
        texts += [ht.strip(s.text()) for s in a.find_all(ht.tag_is("span"))]
    return " / ".join(texts)


def med_profile(body: str) -> dict:
    """Phones, WhatsApp numbers, qualification and languages of a Med profile
    page.
    """
    root = ht.parse(body)
    qualification = ""
    h3 = root.find(lambda n: n.tag == "h3" and ht.strip(n.text()) == "Qualification professionnelle")
    if h3 is not None:
        sib = h3.next_sibling_element()
        if sib is not None and sib.tag == "p":
            qualification = " ".join(ht.strip(t) for t in sib.text_nodes() if ht.strip(t))
    languages = ""
    h3 = root.find(lambda n: n.tag == "h3" and "Langues parlées" in n.text())
    if h3 is not None:
        sib = h3.next_sibling_element()
        if sib is not None and sib.tag == "div":
            languages = ", ".join(ht.strip(t) for t in sib.text_nodes() if ht.strip(t))
    return {
        "phones": _spans_joined(root, "calltel"),
        "whatsapp": _spans_joined(root, "callwhatsapp"),
        "qualification": qualification,
        "languages": languages,
    }


def absolute_link(href: str | None) -> str:
    """A card's link made absolute; a link that is no URL is kept as it is."""
    try:
        return urljoin(DABADOC_ROOT, href) if href is not None else ""
    except ValueError:
        return href


def dabadoc_cards(body: str) -> list[dict]:
    """One record per div.search_doc_row, document order."""
    root = ht.parse(body)
    out = []
    for pos, card in enumerate(root.find_all(ht.has_class("search_doc_row", "div")), start=1):
        link = card.find(lambda n: n.tag == "a" and "href" in n.attrs)
        href = link.get("href") if link is not None else None
        box = card.find(ht.class_is("result-box rounded", "div"))
        dom_id = box.get("id") if box is not None else None
        img = card.find(lambda n: n.tag == "img" and "alt" in n.attrs and "data-src" in n.attrs)
        if card.find(ht.has_class("availabilities-box", "div")) is not None:
            status = "Actif"
        elif "Prendre RDV en Video" in card.text() or card.find(
            ht.class_is("btn btn-success mt-1 text-white", "a")
        ) is not None:
            status = "Passif"
        else:
            status = "Fictif"
        out.append(
            {
                "pos": pos,
                "href": href,
                "practitioner_id": dom_id.rsplit("-", 1)[-1] if dom_id else "",
                "profile_url": absolute_link(href),
                "caption": img.get("alt") if img is not None else "Non trouvé",
                "photo_url": img.get("data-src") if img is not None else "Aucune",
                "status": status,
            }
        )
    return out


def dabadoc_profile(body: str) -> dict:
    """Address, care acts, diplomas, phone and languages of a Dabadoc profile
    page.
    """
    root = ht.parse(body)
    first_text = root.find(ht.has_class("card-text", "div"))
    address = (
        " ".join(ht.strip(t) for t in first_text.text_nodes() if ht.strip(t))
        if first_text is not None else ""
    )
    care_acts = [
        ht.strip(a.text())
        for a in root.find_all(ht.class_is("badge badge-secondary p-2 mb-1", "a"))
        if ht.strip(a.text())
    ]
    diplomas = []
    for i in root.find_all(ht.class_is("fa fa-circle", "i")):
        nxt = i.next_sibling_node()
        if isinstance(nxt, str) and ht.strip(nxt):
            diplomas.append(ht.strip(nxt))
    phone = ""
    btn = root.find(lambda n: n.tag == "a" and n.attrs.get("id") == "phone-number-btn")
    if btn is not None:
        href = btn.get("href") or ""
        phone = href[4:] if href.startswith("tel:") else ""
    languages = ""
    seen_icon = False
    for n in root.iter():
        if not seen_icon and n.tag == "i" and n.attrs.get("class") == "fa fa-language":
            seen_icon = True
        elif seen_icon and n.tag == "div" and "card-text" in n.classes():
            languages = ht.strip(n.text())
            break
    return {
        "address": address,
        "care_acts": care_acts,
        "diplomas": diplomas,
        "phone": phone,
        "languages": languages,
    }


# By platform and kind of response.
PAGE_PARSERS = {
    "Med listing": med_cards,
    "Med profile": med_profile,
    "Dabadoc listing": dabadoc_cards,
    "Dabadoc profile": dabadoc_profile,
}


def page_records(platform: Column, kind: Column, body: Column) -> Column:
    """The records on each page, as a JSON list; null for responses that are no
    pages.  Broken markup is parsed as far as it goes, as browsers do; an error
    in a parser stops the job rather than lose a page."""
    page = F.concat_ws(" ", platform, kind)

    # Without Arrow, Spark hands over a hundred pages at a time instead of ten
    # thousand, so that a worker's memory stays small however large the table is.
    @F.udf("string", useArrow=False)
    def parsed(page: str, body: str | None) -> str | None:
        if body is None:
            return None
        found = PAGE_PARSERS[page](body)
        return json.dumps(found if isinstance(found, list) else [found], ensure_ascii=False)

    return parsed(page, F.when(page.isin(list(PAGE_PARSERS)), body))
