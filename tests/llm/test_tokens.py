"""Token ids against the tokenizers library, and exact round trips."""

from __future__ import annotations

import os
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docsnap.llm import tokens

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no tokenizer")


@pytest.fixture(scope="module")
def both():
    return Tokenizer.from_file(PATH), tokens.Encoder.from_json(tokens.read_tokenizer(PATH))


def check(both, text):
    library, own = both
    (ids,) = own.encode([text])
    assert ids == ",".join(map(str, library.encode(text, add_special_tokens=False).ids)), repr(text)
    assert own.decode(ids) == text


PIECES = [" ", "  ", "\n", "\t ", " \n", "'s", "'ll", "don't", "word", "Été", "ß", "日本語", "²³", "12345", "Ⅷ", "👩‍👩‍👧",
          "!!", "***", "|", "<|endoftext|>", "<|endof", " ", "　", "\r\n", "é", "\x00", "\x1c", "-", "_"]


def test_odd_texts(both):
    for text in ["", " ", "   ", "a   b", "x \n y", "\n\n  z", "ab" * 5000, "a" * 3000, " trailing  ", *PIECES]:
        check(both, text)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PIECES), st.text(max_size=5)), max_size=12))
def test_mixed_texts(both, pieces):
    check(both, "".join(pieces))


def test_digests_of_rows(spark, both):
    texts = [None, "", "Hello there.", "Hello there.", "été <|endoftext|> x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in tokens.token_digests(docs, PATH).collect()}
    for i, text in enumerate(texts):
        ids = both[0].encode(text or "", add_special_tokens=False).ids
        assert got[i] == (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(),
                          sha256((text or "").encode()).hexdigest())
    assert [r.ids for r in tokens.token_ids(docs, PATH).where("text is null").collect()] == [""]
