"""Personal data against plain regular expressions.  All addresses, numbers and
identifiers are made up for these tests."""

from __future__ import annotations

import re
from hashlib import sha256

from docsnap.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    odd = [int(d) for d in digits[-1::-2]]
    return (sum(odd) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def plain_spans(text):
    out = []
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((m.start(), number, m.end(), kind))
    return ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(out))


TEXTS = [
    None, "", "no data", "été à jo.e+x@mail.example.com, a@b.c%x@d.e.f and @x.y z@ z@y", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.255 9.9.9",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 or 4111111111111111 2", "+1 (988) 555-2485 4524132264652876 +12345 +49.170.1234567).",
    "👩 x@y.example.org 👩 10.0.0.1", "a" * 20000, "1" * 20000, "1 " * 20000, "a.b@" * 5000, "+1 " + "(" * 3000, "q@r.st " * 300,
]


def test_known_forms(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = {r.doc_id: r for r in pd.personal_spans(docs).collect()}
    for i, text in enumerate(TEXTS):
        known = ",".join(s for s in rows[i].spans.split(",") if not s.startswith("identifier"))
        assert known == plain_spans(text), (text or "")[:60]
        assert rows[i].base_sha256 == sha256(known.encode()).hexdigest()
        assert rows[i].n_email == plain_spans(text).count("email:")


def test_identifiers_are_found_by_their_context(spark):
    texts = [f"Please write to my contact address: me{i}@mail.example.com today." for i in range(6)]
    texts += ["Also my contact address: member-48213 today.", "Ask for member-48213 there.", "The number of item 55512-AB was high.",
              "The number of item 55513-AB was high.", "The number of item 55514-AB was high."]
    docs = spark.createDataFrame([(i, t, len(t), "x") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, key string")
    rows = {r.doc_id: r for r in pd.personal_spans(docs).collect()}
    assert [rows[i].n_identifier for i in range(len(texts))] == [0] * 6 + [1, 1, 0, 0, 0]
    assert rows[7].spans == "identifier:8:20"
    clean = pd.without_personal_data(docs)
    assert clean.columns == docs.columns
    got = {r.doc_id: r for r in clean.collect()}
    assert got[0].text == "Please write to my contact address: <EMAIL> today." and got[0].n_chars == len(got[0].text)
    assert got[7].text == "Ask for <IDENTIFIER> there." and got[8].text == texts[8]


def test_masking_everywhere(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS[:8]), (0, None), (2, "no data"), (None, "a@b.example.com")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.text) for r in pd.without_personal_data(docs).collect()), key=repr)
    assert len(got) == 11 and (0, None) in got and (None, "<EMAIL>") in got
    # Two numbers side by side are neither a card nor a telephone number as a whole.
    assert (6, "<IDENTIFIER> <IDENTIFIER> +12345 <PHONE>).") in got
    assert pd.without_personal_data(docs.limit(0)).collect() == []


def test_long_texts_of_numbers_and_long_words_before_them(spark):
    # Made-up numbers; few of them are valid cards.
    rows = [(1, " ".join(str(10**14 + i * 7) for i in range(2_000))), (2, " ".join(f"a{i}@b.example" for i in range(1_000)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in pd.personal_spans(docs).collect()}
    assert found[2].n_email == 1_000 and found[2].spans.count("email") == 1_000
    masked = {r.doc_id: r.text for r in pd.without_personal_data(docs).collect()}
    assert masked[2] == " ".join(["<EMAIL>"] * 1_000)


def test_contexts_of_long_words(spark):
    # Made-up badges after a word longer than any window of characters.
    long_word = "w" * 3_000
    rows = [(i, f"{long_word}{'x' * (i % 2)} badge {'a@b' + str(i) + '.example' if i < 8 else f'ZK-{4000 + i}'}") for i in range(10)]
    found = {r.doc_id: r.n_identifier for r in pd.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: int(i >= 8) for i in range(10)}
