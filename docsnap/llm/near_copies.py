"""Near-duplicate documents by the SimHash fingerprint of their word shingles.

Two fingerprints are linked when they differ in at most ``radius`` bits.  The
64 bits are cut into so few segments (``radius // 2 + 1``) that linked
fingerprints differ by at most one bit in some segment.  Each fingerprint is
indexed under every segment with one bit blanked out, so that such a pair
always shares an index entry; entries are matched by equality and every pair
is then verified on all 64 bits.

Only distinct fingerprints are indexed, so exact copies cost nothing here.  An
entry that many fingerprints share is not expanded into all pairs: a spanning
forest of its links is enough for the groups, and entries above
``BLOCK`` fingerprints are compared block against block in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsnap.llm.components import components
from docsnap.llm.shared import attach, stored

# Fingerprints of one index entry that a task compares at once.
BLOCK = 4096
# Entries up to this size are compared pair by pair for many entries at once.
SHORT = 32
FOUND = "a bigint, b bigint, entry bigint, block int"


def simhash(text: str, shingle: int) -> int:
    """Fingerprint of a text: bit i is set when it is set in over half of the
    XXH64 hashes (seed 42) of the ``shingle``-word shingles, repeats included.
    A-Z are lower-cased; a shorter text is one shingle; no words give zero."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - shingle + 1)
    spans = zip(starts[:count].tolist(), ends[-count:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[s:e], 42) for s, e in spans), np.uint64, count)
    votes = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """The SimHash of a text column as a bigint; null counts as empty."""
    @F.pandas_udf("bigint")
    def hashed(texts):
        return texts.map(lambda t: simhash(t, shingle))

    return hashed(F.coalesce(text, F.lit("")))


def _rooted(hashed: DataFrame, radius: int) -> DataFrame:
    """For each fingerprint of ``hashed`` (doc_id, bits, text_hash): its first
    document, its number of documents, and the root of its group; stored.  The
    first document has the least doc_id, null last, then the least text_hash."""
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    texts = stored(hashed.groupBy("bits").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("docs")), "fingerprints")
    roots = components(fingerprint_links(texts.select("bits"), radius))
    return stored(
        texts.join(roots, texts.bits == roots.node, "left")
        .select("bits", "first", "docs", F.coalesce("root", "bits").alias("root")), "fingerprints")


def _hashed(docs: DataFrame, shingle: int) -> DataFrame:
    return stored(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("bits"), F.xxhash64("text").alias("text_hash")), "fingerprints")


def near_copies(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group ``docs`` (doc_id, text) into near copies.

    Returns doc_id, fingerprint (16 hex digits) and component_id: the least
    doc_id among the documents that a chain of links reaches.  Every row of
    ``docs`` gives one row, repeated rows too.  Texts without words, null ones
    included, have fingerprint zero and are linked like others.  A null doc_id
    is never the least unless its whole group has none."""
    hashed = _hashed(docs, shingle)
    rooted = _rooted(hashed, radius)
    least = stored(rooted.groupBy("root").agg(
        F.min("first")["doc_id"].alias("component_id"), F.count(F.lit(1)).alias("copies")), "fingerprints")
    groups = stored(
        attach(rooted.drop("first"), least, "root").select("bits", "component_id", F.col("docs").alias("copies")),
        "fingerprints")
    return attach(hashed, groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with
    the least doc_id.  Rows that share a doc_id, or have none, are judged by
    their own texts; of rows with the same doc_id and text one stays."""
    hashed = _hashed(docs, shingle)
    first = _rooted(hashed, radius).groupBy("root").agg(F.min("first").alias("first"))
    rows = hashed.groupBy(F.struct("doc_id", "text_hash").alias("row")).agg((F.count(F.lit(1)) > 1).alias("repeated"))
    chosen = first.select(F.struct("first.doc_id", "first.text_hash").alias("row"))
    kept = stored(chosen.join(rows, "row").select("row.*", "repeated"), "kept")

    def held(part: DataFrame) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(part["doc_id"]) & (F.xxhash64(docs["text"]) == part["text_hash"])
        return docs.join(part, same, "left_semi")

    # Only the texts of repeated rows are compared and moved for it.
    return held(kept.where("not repeated")).unionByName(held(kept.where("repeated")).dropDuplicates(["doc_id", "text"]))


def fingerprint_links(texts: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the distinct fingerprints ``texts.bits`` that differ
    in at most ``radius`` bits: enough of them to join each group, not all."""
    masks = blanked_segments(radius)
    every = F.array(*[F.lit(_signed(m & ~(1 << bit))) for bit, m in enumerate(masks)])
    # The low six bits of an entry name the bit that is blanked out.
    entry = F.expr("(xxhash64(bit, bits & mask) & -64L) | bit")
    index = (texts.select("bits", F.posexplode(every).alias("bit", "mask"))
             .select(entry.alias("entry"), "bits").repartition("entry").sortWithinPartitions("entry"))
    found = stored(index.mapInArrow(lambda batches: _match(batches, radius, masks), FOUND), "links")
    return found.where("b is not null").select("a", "b").unionByName(_large_entries(found, radius))


def blanked_segments(radius: int) -> list[int]:
    """For each of the 64 bits, the mask of the segment that holds it."""
    count = radius // 2 + 1
    edges = [round(i * 64 / count) for i in range(count + 1)]
    masks = []
    for low, high in zip(edges, edges[1:], strict=False):
        masks += [((1 << high) - 1) & ~((1 << low) - 1)] * (high - low)
    return masks


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _match(batches: Iterator[pa.RecordBatch], radius: int, masks: list[int]) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal entries of a sorted stream.  A run longer
    than ``BLOCK`` is passed on in numbered blocks instead."""
    segments = np.array(masks, np.uint64)
    entries, bits, block = np.empty(0, np.int64), np.empty(0, np.uint64), 0
    for batch in batches:
        entries = np.concatenate((entries, batch.column(0).to_numpy()))
        bits = np.concatenate((bits, batch.column(1).to_numpy().view(np.uint64)))
        if not len(entries):
            continue
        open_run = int(np.searchsorted(entries, entries[-1]))
        if open_run:
            if block:  # the long run has ended inside this batch
                end = int(np.searchsorted(entries, entries[0], "right"))
                yield _deferred(entries[:end], bits[:end], block)
                entries, bits, open_run, block = entries[end:], bits[end:], open_run - end, 0
            if open_run:
                yield _links(entries[:open_run], bits[:open_run], radius, segments)
            entries, bits = entries[open_run:], bits[open_run:]
        while len(entries) > BLOCK:
            yield _deferred(entries[:BLOCK], bits[:BLOCK], block)
            entries, bits, block = entries[BLOCK:], bits[BLOCK:], block + 1
    if len(entries):
        yield _deferred(entries, bits, block) if block else _links(entries, bits, radius, segments)


def _rows(a, b, entries, blocks) -> pa.RecordBatch:
    signed = lambda x: x if x is None else pa.array(x.view(np.int64))
    size = len(a)
    return pa.RecordBatch.from_arrays(
        [signed(a), signed(b) if b is not None else pa.nulls(size, pa.int64()),
         pa.array(entries) if entries is not None else pa.nulls(size, pa.int64()),
         pa.array(blocks) if blocks is not None else pa.nulls(size, pa.int32())],
        names=["a", "b", "entry", "block"])


def _deferred(entries, bits, block: int) -> pa.RecordBatch:
    return _rows(bits, None, entries, np.full(len(bits), block, np.int32))


def _links(entries, bits, radius: int, segments) -> pa.RecordBatch:
    edges = np.flatnonzero(np.concatenate(([True], entries[1:] != entries[:-1], [True])))
    sizes = np.diff(edges)
    found = [spanning_links(bits[edges[i] : edges[i + 1]], radius) for i in np.flatnonzero(sizes > SHORT)]
    short = np.repeat(sizes <= SHORT, sizes)
    entries, bits = entries[short], bits[short]
    for step in range(1, SHORT):
        at = np.flatnonzero(entries[step:] == entries[:-step])
        if not len(at):
            break
        a, b = bits[at], bits[at + step]
        differ, blank = a ^ b, (entries[at] & 63).astype(np.uint64)
        inside = differ & segments[blank.astype(np.int64)]
        lowest = segments[blank.astype(np.int64)] & -segments[blank.astype(np.int64)]
        bit = np.left_shift(np.uint64(1), blank)
        # A pair meets under each blank bit of an equal segment: report it once.
        once = (inside == bit) | ((inside == 0) & (bit == lowest))
        near = once & (np.bitwise_count(differ) <= radius)
        found.append((a[near], b[near]))
    a, b = (np.concatenate([np.empty(0, np.uint64), *(f[i] for f in found)]) for i in (0, 1))
    return _rows(a, b, None, None)


def spanning_links(bits, radius: int) -> tuple:
    """Links that join the same groups as all pairs within ``radius`` do, at
    most one per fingerprint."""
    left, parents, children = bits.copy(), [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= radius
            if near.any():
                children.append(left[near])
                parents.append(np.full(len(children[-1]), at))
                queue.extend(children[-1])
                left = left[~near]
    none = [np.empty(0, np.uint64)]
    return np.concatenate(none + parents), np.concatenate(none + children)


def _large_entries(found: DataFrame, radius: int) -> DataFrame:
    """Links within the entries that were passed on in blocks: each pair of
    blocks of an entry meets in a task of its own."""
    blocks = found.where("b is null").select("entry", "block", F.col("a").alias("bits"))
    counts = blocks.groupBy("entry").agg(F.max("block").alias("last"))
    met = (blocks.join(counts, "entry")
           .select("entry", "bits", "block", F.explode(F.sequence(F.lit(0), "last")).alias("other"))
           .select("entry", "bits", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))

    def linked(group: pa.Table) -> pa.Table:
        bits = np.unique(group.column("bits").to_numpy()).view(np.uint64)
        a, b = spanning_links(bits, radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return met.groupBy("entry", "i", "j").applyInArrow(linked, "a bigint, b bigint")
