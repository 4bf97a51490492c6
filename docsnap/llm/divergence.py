"""How far the sources of a language differ in the words they use.

Every source of a language gives each kept term a smoothed share of its words.
The divergence of two sources is a sum over all kept terms, although most terms
occur in neither.  The terms are therefore held in an index by term, dealt over
the tasks, and a task adds up one source at a time: each of the source's terms
is looked up in the index, and what the other sources hold there is added to a
dense row with one number per peer.  No pair of postings is ever written out.
Terms that a source lacks have the same share everywhere, its baseline, so their
part is added in one product and corrected where a term does occur.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsnap.llm.shared import LETTERS, stored

SCALE = 1_000_000_000
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# A task writes its word counts out when it holds so many.
COUNTS_HELD = 500_000
GROUP = ["lang", "source"]


def word_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n and documents: occurrences, and documents with the
    term.  A task counts before it writes, so a term may have several rows."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (times, documents) in counts.items():
                terms = pa.array(times, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(times), pa.string()), "source": pa.array([source] * len(times), pa.string()), "term": terms,
                    "n": pa.array(times.values(), pa.int64()), "documents": pa.array([documents[t] for t in times], pa.int64())})
            counts.clear()

        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
                words = text.translate(LETTERS).split()
                times, documents = counts[lang, source]
                times.update(words)
                documents.update(set(words))
            if sum(len(times) for times, _ in counts.values()) > COUNTS_HELD:
                yield from rows()
        yield from rows()

    return docs.mapInArrow(counted, "lang string, source string, term string, n bigint, documents bigint")


def term_index(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """One row per language and kept term with the sources that use it and how
    often: lang, term, sources and counts (arrays in the same order)."""
    by_source = word_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    terms = by_source.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("uses"))
    return terms.where(F.col("documents") >= least_documents).select(
        "lang", "term", F.col("uses.source").alias("sources"), F.col("uses.n").alias("counts"))


def share(count: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 2) / (total + 2 * terms)), by long division in
    steps of a thousand so that no product leaves 64 bits."""
    rest, divisor, quotient = count + 2, total + 2 * terms, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, divisor)
        quotient = quotient * 1000 + digits
    return quotient + 1


def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What two shares of a term add to the divergence."""
    return (p - q) ** 2 // (p + q)


class Accumulator:
    """Sums of one language over a slice of its terms.

    ``sources`` are those of the language with their number of kept words."""

    def __init__(self, sources: dict[str, int], terms: int):
        self.number = {source: i for i, source in enumerate(sources)}
        self.totals = np.array(list(sources.values()), np.int64)
        self.terms = terms
        self.zero = share(np.zeros_like(self.totals), self.totals, terms)
        self.zeros_apart = apart(self.zero[:, None], self.zero)
        self.pairs = np.zeros((len(sources), len(sources)), np.int64)

    def add(self, term: np.ndarray, source: np.ndarray, count: np.ndarray, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
        """Add postings, sorted by ``term`` (0 to n_terms - 1).  Returns for each
        posting how far the source is above its language, else -1."""
        p = share(count, self.totals[source], self.terms)
        first = np.searchsorted(term, np.arange(n_terms + 1))
        size = len(self.totals)
        baseline, both = np.zeros((size, size), np.int64), np.zeros((size, size), np.int64)
        for row in np.unique(source):
            own = np.flatnonzero(source == row)
            for part in np.array_split(own, len(own) * size // 1_000_000 + 1):
                baseline[row] += apart(p[part][:, None], self.zero).sum(0)
            begin, length = first[term[own]], np.diff(first)[term[own]]
            at = np.arange(length.sum()) + np.repeat(begin - (np.cumsum(length) - length), length)
            peer, mine, theirs = source[at], np.repeat(p[own], length), p[at]
            meeting = apart(mine, theirs) - apart(mine, self.zero[peer]) - apart(self.zero[row], theirs)
            np.add.at(both[row], peer, meeting + self.zeros_apart[row, peer])
        used = np.bincount(source, minlength=size)
        self.pairs += baseline + baseline.T + both + (n_terms - used[:, None] - used) * self.zeros_apart
        whole = np.bincount(term, count, n_terms).astype(np.int64)
        q = share(whole, int(self.totals.sum()), self.terms)[term]
        return np.where(p > q, apart(p, q), -1)


def source_sums(index: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, part, item and value: for each task's slice of the index the
    divergence of all pairs of sources, and the leading terms of each source."""
    languages: dict[str, dict[str, int]] = defaultdict(dict)
    terms = {}
    for row in groups.collect():  # as many rows as languages have sources; the result has their square
        languages[row.lang][row.source] = row.n
        terms[row.lang] = row.terms

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, Accumulator] = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                rows = batch.take(np.flatnonzero(langs.indices.to_numpy() == code))
                held = sums.setdefault(lang, Accumulator(languages[lang], terms[lang]))
                lengths = rows.column("counts").value_lengths().to_numpy()
                term = np.repeat(np.arange(rows.num_rows), lengths)
                names = rows.column("sources").flatten().dictionary_encode()
                source = np.array([held.number[s] for s in names.dictionary.to_pylist()])[names.indices.to_numpy()]
                above = held.add(term, source, rows.column("counts").flatten().to_numpy(), rows.num_rows)
                for name, number in held.number.items():
                    own = np.flatnonzero((source == number) & (above >= 0))
                    if len(own) > TOP_TERMS:  # equal values at the edge all stay
                        own = own[above[own] >= np.partition(above[own], -TOP_TERMS)[-TOP_TERMS]]
                    yield _rows(lang, name, "term", rows.column("term").take(term[own]), above[own])
        for lang, held in sums.items():
            for source, number in held.number.items():
                yield _rows(lang, source, "pair", pa.array(held.number, pa.string()), held.pairs[number])

    return index.mapInArrow(summed, "lang string, source string, part string, item string, value bigint")


def _rows(lang: str, source: str, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    same = {name: pa.array([value] * len(items), pa.string()) for name, value in (("lang", lang), ("source", source), ("part", part))}
    return pa.RecordBatch.from_pydict({**same, "item": items, "value": pa.array(values, pa.int64())})


def source_divergence(docs: DataFrame) -> DataFrame:
    """Compare the sources of each language in ``docs`` (text, lang, source).

    Returns lang, source, part, item, value and rank (from 1 within the source
    and part, highest value first).  Part ``pair`` has the divergence from each
    other source of the language; part ``term`` the ten terms that the source
    uses most above its language.  Terms are runs of letters in at least
    ``LEAST_DOCUMENTS`` documents of the language.  Null columns count as empty
    text; a language without kept terms has pairs of value 0; a language with
    one source has no pairs; repeated rows count as often as they occur.  A task
    holds one number for each pair of sources of a language."""
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")])
    index = stored(term_index(texts), "divergence")
    sizes = index.select("lang", F.inline(F.arrays_zip("sources", "counts"))).groupBy("lang", F.col("sources").alias("source")).agg(F.sum("counts").alias("n"))
    kept = index.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    groups = stored(texts.select(*GROUP).distinct().join(sizes, GROUP, "left").join(kept, "lang", "left").select(*GROUP, zero("n"), zero("terms")), "divergence")
    pairs = groups.select(*GROUP).join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    nothing = pairs.select(*GROUP, F.lit("pair").alias("part"), "item", F.lit(0).cast("bigint").alias("value"))
    sums = source_sums(index, groups).where("part = 'term' or source != item").unionByName(nothing)
    values = sums.groupBy(*GROUP, "part", "item").agg(F.sum("value").alias("value"))
    return values.withColumn("rank", _rank()).where(f"part = 'pair' or rank <= {TOP_TERMS}")


def _rank() -> Column:
    return F.row_number().over(Window.partitionBy(*GROUP, "part").orderBy(F.desc("value"), "item"))
