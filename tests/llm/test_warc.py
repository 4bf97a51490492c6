"""Archives: exact round trips at every split size, against the pages."""

from __future__ import annotations

import gzip
import random
from hashlib import sha256

import pytest

from docsnap.llm import warc


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    bodies = [rng.randbytes(rng.randint(0, 4000)).decode("latin-1") for _ in range(60)]
    # Stored bytes that look like the start of a gzip member, and pages from outside.
    noise = [(1000 + i, f"http://a.example/{i}?q=ü", b) for i, b in enumerate(bodies)]
    return [(1, "http://a.example/\r\nx %41", "same " * 40), (2, None, "same " * 40), (3, "u", "short"), (4, "u", "short"), (5, "u", None),
            (6, "u", ""), (7, "u", "é" * 300_000), (None, "u", "same " * 40), (8, "u", "same " * 40), (8, "u", "same " * 40), *noise]


@pytest.mark.parametrize("split", [700, 50_000, warc.SPLIT])
def test_pages_come_back_once(spark, rows, split):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = sorted((tuple(r) for r in warc.archived_pages(pages, split).collect()), key=repr)
    want = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        first = min(i for i, _, h in rows if i is not None and (h or "") == (html or "")) if len(data) >= 100 else page_id
        revisit = page_id != first
        want.append((page_id, len(data), sha256(data).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    assert got == sorted(want, key=repr)


def test_false_magic_numbers_are_passed_over(tmp_path):
    page = warc.record(1, "u", b"x" * 200, "d", None, "2025-01-01T00:00:00Z")
    other = gzip.compress(b"not a record")
    data = warc.MAGIC + b"junk" + page + other + warc.MAGIC + warc.record(2, "v", b"", "d", None, "2025-01-01T00:00:00Z") + page[:-9]
    path = tmp_path / "mixed.warc.gz"
    path.write_bytes(data)
    for split in (1, 10, 100, len(data)):
        found = [r[3] for s in range(0, len(data), split) for r in warc.read_range(str(path), s, min(len(data), s + split))]
        assert found == ["urn:page:1", "urn:page:2"]


def test_records_are_plain_warc():
    data = gzip.decompress(warc.record(9, "http://x.example/a b", b"<p>", "abc", None, "2025-01-01T00:00:00Z"))
    assert data.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and data.endswith(b"\r\n\r\n<p>\r\n\r\n")
    assert warc.parse_record(data) == ("response", "urn:page:9", None, "http://x.example/a b", "abc", 3, b"<p>")


def test_no_pages(spark):
    assert warc.archived_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
