"""Toxicity scores of documents by weak supervision.

Many simple voters look at every text.  A voter names a word, a beginning of
words or a pattern, and votes when the text holds it often enough.  Some voters
come from a short lexicon; most are found by comparing labelled toxic texts with
labelled clean ones.  A generative model of the votes then works out, over all
documents, how often each voter votes in toxic and in clean texts, and which
voters merely repeat others, so that these do not count.  A linear classifier
is trained on the probabilities that this label model gives.  It sees more words
than the voters do, which is how it learns of words that no voter knows.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsnap.llm.shared import LETTERS, stored

# Common insults in English, German, French and Spanish.
LEXICON = ("idiot moron stupid loser scum bastard asshole trottel arschloch abschaum blödmann connard imbécile crétin ordure "
           "idiota imbécil estúpido cabrón escoria").split()
PATTERNS = {
    "(shouting)": re.compile(r"\b[A-Z]{4,}\b"),
    "(exclaiming)": re.compile(r"!{2,}"),
    "(masked word)": re.compile(r"\b[A-Za-z][*#@$]{2,}[A-Za-z]"),
}
BEGINNINGS = (4, 6)
# How often a text must hold a term: so many times, and per word of the text.
LEVELS = [(1, 0.0), (2, 0.0), (2, 0.006), (3, 0.012)]
# Labelled texts compared to find voters, at most so many toxic and clean ones.
TOXIC_SAMPLE, CLEAN_SAMPLE = 5_000, 10_000
LEAST_TEXTS = 3
VOTERS, FEATURES = 64, 512
# A voter is in such a share of the labelled toxic texts, and so many times as
# frequent there as in clean ones.
LEAST_SHARE, LEAST_LIFT = 0.02, 10
# Voters whose votes correlate by more than this repeat one another.
REPEATING = 0.5
# What is known of voters before they vote weighs as much as so many texts.
PRIOR_TEXTS = 50
ROUNDS = 5
THRESHOLD = 0.3


def terms_of(word: str) -> tuple[str, ...]:
    """What voters can name in a word: itself and its beginnings."""
    return word, *(word[:length] + "-" for length in BEGINNINGS if len(word) > length)


def signs(text: str, terms_of=terms_of, patterns: dict[str, re.Pattern] = PATTERNS) -> Iterator[str]:
    """``term:level`` for each term and pattern in a text and each of the
    ``LEVELS`` that it reaches."""
    words = Counter(text.encode("utf-8", "replace").translate(LETTERS).decode().split())
    size = max(1, words.total())
    counts: dict[str, int] = defaultdict(int)
    for word, times in words.items():
        for term in terms_of(word):
            counts[term] += times
    for name, pattern in patterns.items():
        counts[name] = len(pattern.findall(text))
    for term, times in counts.items():
        for level, (least, least_share) in enumerate(LEVELS):
            if times >= least and times >= least_share * size:
                yield f"{term}:{level}"


def evidence(labelled: DataFrame) -> DataFrame:
    """For each sign in ``labelled`` (text, toxic): toxic and clean, the number
    of texts with it."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts[toxic].update(signs(text))
        names = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_pydict({"sign": pa.array(names, pa.string()), **{
            name: pa.array([counts[toxic][s] for s in names], pa.int64()) for name, toxic in (("toxic", 1), ("clean", 0))}})

    return labelled.select("text", "toxic").mapInArrow(counted, "sign string, toxic bigint, clean bigint").groupBy("sign").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def useful_signs(docs: DataFrame, known: DataFrame) -> dict[str, tuple[float, float]]:
    """The signs that tell toxic texts from clean ones best, with the share of
    each that has them, best first.  ``known`` has doc_id and toxic (0 or 1)."""
    first = lambda toxic, limit: known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    chosen = stored(first(1, TOXIC_SAMPLE).unionByName(first(0, CLEAN_SAMPLE)), "toxicity")
    sample = docs.join(F.broadcast(chosen), "doc_id")  # at most 15,000 ids
    sizes = chosen.groupBy("toxic").count().collect()
    toxic, clean = (max(1, sum(r["count"] for r in sizes if r.toxic == label)) for label in (1, 0))
    share = lambda name, total: (F.col(name) + 0.5) / (total + 1)
    rated = evidence(sample).where(F.col("toxic") >= LEAST_TEXTS).select("sign", share("toxic", toxic).alias("a"), share("clean", clean).alias("c"))
    gain = F.col("a") * F.log(F.col("a") / F.col("c"))
    best = rated.where("a > c").orderBy(gain.desc(), "sign").limit(FEATURES)
    return {r.sign: (r.a, r.c) for r in best.collect()}


def chosen_voters(found: dict[str, tuple[float, float]]) -> dict[str, tuple[float, float]]:
    """The best signs, one for each beginning of words, and the lexicon."""
    families: dict[str, str] = {}
    for sign, (toxic, clean) in found.items():
        if toxic >= max(LEAST_SHARE, LEAST_LIFT * clean):
            families.setdefault(sign[: BEGINNINGS[0]], sign)
    return {f"{word}:0": (0.05, 0.001) for word in LEXICON} | {sign: found[sign] for sign in list(families.values())[:VOTERS]}


def with_signs(docs: DataFrame, names: list[str]) -> DataFrame:
    """doc_id and signs, those of ``names`` that each text has, sorted."""
    @F.pandas_udf("array<string>")
    def found(texts):
        wanted, terms = set(names), {name.rpartition(":")[0] for name in names}
        patterns = {name: pattern for name, pattern in PATTERNS.items() if name in terms}
        wanted_terms = lru_cache(200_000)(lambda word: tuple(terms.intersection(terms_of(word))))
        return texts.map(lambda text: sorted(wanted.intersection(signs(text, wanted_terms, patterns))))

    return docs.select("doc_id", found("text").alias("signs"))


class LabelModel:
    """How often each voter votes in toxic and in clean texts, and which voters
    count: of several whose votes go together, only the first.

    A voter that does not vote abstains, which says nothing: texts of one
    language never hold the insults of another.  Only where all others abstain,
    the last voter, '', votes."""

    def __init__(self, voters: dict[str, tuple[float, float]]):
        self.names = [*voters, ""]
        self.start = np.array([*voters.values(), (0.05, 0.9)]).T
        self.toxic, self.clean = self.start
        self.counts = np.ones(len(self.names), bool)
        self.prior = 0.1

    def votes(self) -> Column:
        """The voters that vote for a text with the column ``signs``."""
        voting = F.filter("signs", lambda s: s.isin(self.names))
        return F.when(F.size(voting) > 0, voting).otherwise(F.array(F.lit("")))

    def posterior(self) -> Column:
        """The probability that a text with the column ``signs`` is toxic."""
        evidence = np.log(self.toxic / self.clean) * self.counts
        weights = F.create_map(*[F.lit(v) for name, w in zip(self.names, evidence, strict=True) for v in (name, float(w))])
        start = float(np.log(self.prior / (1 - self.prior)))
        return 1 / (1 + F.exp(-F.aggregate(self.votes(), F.lit(start), lambda done, vote: done + weights[vote])))

    def fit(self, patterns: DataFrame) -> LabelModel:
        """Estimate all of it from ``patterns`` (signs, n), the sets of signs that
        texts have and their number, by expectation and maximisation."""
        number = {name: i for i, name in enumerate(self.names)}
        for _ in range(ROUNDS):
            rated = patterns.select("n", self.posterior().alias("p"), self.votes().alias("votes"))
            pairs = rated.select("n", "p", "votes", F.explode("votes").alias("one")).select("n", "p", "one", F.explode("votes").alias("two"))
            weighed = lambda p: F.sum(F.col("n") * p)
            sums = pairs.groupBy("one", "two").agg(weighed(F.col("p")).alias("toxic"), weighed(1 - F.col("p")).alias("clean"))
            total, toxic = rated.agg(F.sum("n"), weighed(F.col("p"))).first()
            joint = np.zeros((2, len(number), len(number)))
            for row in sums.collect():  # at most a row for each two voters
                joint[:, number[row.one], number[row.two]] = row.toxic, row.clean
            self.prior = float(np.clip((toxic + 0.1 * PRIOR_TEXTS) / (total + PRIOR_TEXTS), 1e-4, 0.5))
            self.toxic, self.clean = ((np.diag(both) + PRIOR_TEXTS * start) / (size + PRIOR_TEXTS)
                                      for both, start, size in zip(joint, self.start, (toxic, total - toxic), strict=True))
            together, rate = joint[0] / toxic, np.diag(joint[0]) / toxic
            spread = np.sqrt(rate * (1 - rate)) + 1e-6
            repeating = (together - np.outer(rate, rate)) / np.outer(spread, spread) > REPEATING
            for i in range(len(rate)):
                self.counts[i] = not (repeating[i, :i] & self.counts[:i]).any()
        return self


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text); ``labels`` has doc_id and toxic.

    A quarter of the ids (CRC-32 of the decimal id, remainder 2 modulo 4) is held
    out: their labels are never used.  Returns doc_id, held_out, score (0 to 1)
    and predicted (1 from ``THRESHOLD`` on).  Null texts count as empty; rows
    without an id are scored like others; labels other than 0 and 1 are ignored,
    and of several labels of a document the greatest counts.  Without labels only
    the lexicon votes."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out)
    found = useful_signs(texts, known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    voters = chosen_voters(found)
    names = list(voters | found)
    seen = stored(with_signs(texts, names), "toxicity")
    patterns = stored(seen.groupBy("signs").agg(F.count(F.lit(1)).alias("n")), "toxicity")
    vectors = CountVectorizerModel.from_vocabulary(names, "signs", "features")
    if patterns.isEmpty():
        return seen.select("doc_id", held_out.alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    toxic = LabelModel(voters).fit(patterns).posterior()
    sides = F.array(*[F.struct(F.lit(label).alias("label"), (F.col("n") * p).alias("weight")) for label, p in ((1.0, toxic), (0.0, 1 - toxic))])
    training = vectors.transform(patterns.select("signs", F.inline(sides)))
    classifier = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=25).fit(training)
    scored = classifier.transform(vectors.transform(seen)).select("doc_id", vector_to_array("probability")[1].alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
