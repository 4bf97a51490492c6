"""Personal data in texts: fixed patterns, and identifiers found by context.

E-mail and IP addresses, card and telephone numbers are found by their form.  A
run of digits that is too long for one number, because two of them stand side by
side, is searched again for its parts, which count as identifiers.  All of them
then serve as seeds for identifiers of unknown form: the two words before
an entity are a pattern, and a pattern is trusted when known entities follow it
at least half of the times that it occurs in all texts, and enough different
ones.  Identifiers after a trusted pattern become known wherever they stand,
which may make further patterns trusted; this is repeated ``ROUNDS`` times.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsnap.llm.shared import stored

# Forms of personal data, in the order in which spans at one place are listed.
# Possessive repeats and the look-behinds change no match: they keep a long run
# of characters from being tried again from each of its places.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Stricter forms of card and telephone numbers that stand side by side.
PARTS = {
    "card": r"(?<![0-9])[0-9]{14,19}(?![0-9])",
    "phone": r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{4}(?![0-9])",
}
# Any token of 6 to 40 letters, digits, hyphens and underscores with four digits.
IDENTIFIER = r"(?<![^\x20\x09-\x0D(\"'])(?=(?:[A-Za-z_-]*+[0-9]){4})[A-Za-z0-9_-]{6,40}(?![A-Za-z0-9_@=/+-])"
OCTETS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
# The two words before an entity.  They are looked for in so many characters
# before it, and in more where those do not hold both words whole.
CONTEXT = r"[\x20\x09-\x0D]([^\x20\x09-\x0D]+)[\x20\x09-\x0D]+([^\x20\x09-\x0D]+)[\x20\x09-\x0D]+$"
REACHES = [80, 2_000, 1 << 30]
# Spans, and the characters of a new text, are gathered in parts of this size,
# so that adding one copies no more than a part.
SPANS_HELD, TEXT_HELD = 200, 10_000
ROUNDS = 2
LEAST_ENTITIES = 3
LEAST_SHARE = 0.5
NO_SPANS = "array<struct<start:int,kind_no:int,end:int,kind:string,value:string>>"


def matches(text: Column, kind: str, number: int, pattern: str, valid=lambda span: F.lit(True)) -> Column:
    """Spans of the valid matches of a pattern, by summing the lengths of all
    matches and of the text between them."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(found, between, lambda value, gap: F.struct(
        value.alias("value"), F.length(gap).alias("gap"), F.length(value).alias("size"), valid({"value": value}).alias("valid")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(NO_SPANS).alias("spans"), F.array().cast(f"array<{NO_SPANS}>").alias("parts"))

    def add(done: Column, piece: Column) -> Column:
        begins = done["at"] + piece["gap"]
        ends = begins + piece["size"]
        span = F.array(F.struct(begins.alias("start"), F.lit(number).alias("kind_no"), ends.alias("end"), F.lit(kind).alias("kind"), piece["value"].alias("value")))
        full = piece["valid"] & (F.size(done["spans"]) >= SPANS_HELD)
        spans = F.when(full, span).when(piece["valid"], F.concat(done["spans"], span)).otherwise(done["spans"])
        parts = F.when(full, F.concat(done["parts"], F.array(done["spans"]))).otherwise(done["parts"])
        return F.struct(ends.alias("at"), spans.alias("spans"), parts.alias("parts"))

    return F.aggregate(F.filter(pieces, lambda p: p["value"].isNotNull()), start, add, lambda s: F.concat(F.flatten(s["parts"]), s["spans"]))


def _valid(kind: str):
    """Whether a span that has the form of ``kind`` is one."""
    digits = lambda span: F.regexp_replace(span["value"], "[^0-9]", "")
    return {
        "email": lambda span: F.lit(True),
        "ip": lambda span: span["value"].rlike(OCTETS),
        "card": lambda span: F.length(digits(span)).between(14, 19) & F.call_function("luhn_check", digits(span)),
        "phone": lambda span: F.length(digits(span)).between(10, 15),
    }[kind]


def _apart(spans: Column, others: str) -> Column:
    """The spans that overlap none of the column ``others``, which is bound to a
    variable so that it is worked out once and not for every span."""
    overlap = lambda s, o: (o["start"] < s["end"]) & (s["start"] < o["end"])
    return F.transform(F.array(others), lambda known: F.filter(spans, lambda s: ~F.exists(known, lambda o: overlap(s, o))))[0]


def with_known_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with _text (never null), _known, the spans of all forms of
    personal data by start and kind, and _parts, those side by side."""
    rows = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    text, none = F.col("_text"), F.array().cast(NO_SPANS)
    hints = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike(r"[0-9][\x20-]?[0-9]"), "phone": text.contains("+")}
    spans = [F.when(hints[kind], matches(text, kind, i, pattern, _valid(kind))).otherwise(none)
             for i, (kind, pattern) in enumerate(FORMS.items())]
    rows = rows.withColumn("_known", F.array_sort(F.concat(*spans)))
    parts = [F.when(hints[kind], matches(text, "identifier", len(FORMS), pattern, _valid(kind))).otherwise(none)
             for kind, pattern in PARTS.items()]
    return rows.withColumn("_parts", _apart(F.concat(*parts), "_known"))


def annotated(docs: DataFrame) -> DataFrame:
    """doc_id, key (of the id and text), known, parts, and entities: the known
    spans and possible identifiers outside of them with their contexts; stored."""
    rows = with_known_spans(docs.select("doc_id", "text")).select(
        "doc_id", F.xxhash64("doc_id", "_text").alias("key"), F.col("_text").alias("text"), F.col("_known").alias("known"),
        F.col("_parts").alias("parts"), F.concat("_known", "_parts").alias("all"))
    possible = F.when(F.col("text").rlike("[0-9]"), matches(F.col("text"), "identifier", len(FORMS), IDENTIFIER)).otherwise(F.array().cast(NO_SPANS))
    rows = rows.withColumn("possible", _apart(possible, "all"))

    def context(span: Column, reach: int) -> Column:
        begin = F.greatest(F.lit(0), span["start"] - reach)
        before = F.lower(F.concat(F.when(begin == 0, " ").otherwise(""), F.substring("text", begin + 1, span["start"] - begin)))
        word = lambda i: F.regexp_extract(before, CONTEXT, i)
        return F.when(word(1) != "", F.xxhash64(word(1), word(2)))

    def placed(span: Column) -> Column:
        return F.struct(F.coalesce(*[context(span, reach) for reach in REACHES]).alias("context"), span.alias("span"))

    return stored(rows.select("doc_id", "key", "known", "parts", F.transform(F.concat("known", "possible"), placed).alias("entities")), "personal")


def occurrences(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """How often each of the ``contexts`` occurs in all texts, whatever follows.

    Pairs of words are counted before they are matched: common pairs become
    contexts sooner or later, and would then be matched once per occurrence."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    each = docs.select(words.alias("words")).select(F.explode(pairs).alias("context"))
    return each.groupBy("context").agg(F.count(F.lit(1)).alias("occurs")).join(contexts, "context")


def trusted_contexts(docs: DataFrame, entities: DataFrame) -> DataFrame:
    """Contexts that personal data follows, learned from ``entities`` (context,
    kind, value)."""
    graph = stored(entities.where("context is not null").groupBy("context", "value")
                   .agg(F.count(F.lit(1)).alias("times"), F.max((F.col("kind") != "identifier").cast("int")).alias("known")), "personal")
    frequent = graph.groupBy("context").agg(F.count(F.lit(1)).alias("values")).where(F.col("values") >= LEAST_ENTITIES)
    totals = stored(occurrences(docs, stored(frequent.select("context"), "personal")), "personal")
    graph = graph.join(totals, "context")
    trusted = None
    for _ in range(ROUNDS):
        if trusted is not None:
            learned = graph.join(trusted, "context", "left_semi").select("value").distinct().withColumn("found", F.lit(1))
            graph = graph.join(learned, "value", "left").withColumn("known", F.greatest("known", F.coalesce("found", F.lit(0)))).drop("found")
        scores = graph.groupBy("context", "occurs").agg(F.sum("known").alias("values"), F.sum(F.col("times") * F.col("known")).alias("times"))
        trusted = stored(scores.where((F.col("values") >= LEAST_ENTITIES) & (F.col("times") >= LEAST_SHARE * F.col("occurs"))).select("context"), "personal")
    return trusted


def found_identifiers(docs: DataFrame, notes: DataFrame) -> DataFrame:
    """key and found: the identifiers that trusted contexts lead to, for the
    texts that have any.  An identifier found once is found in every text."""
    entities = notes.select("key", F.explode("entities").alias("e")).select("key", "e.context", "e.span.*", "e.span")
    trusted = trusted_contexts(docs, entities)
    unknown = entities.where("kind = 'identifier'")
    values = stored(unknown.join(trusted, "context", "left_semi").select("value").distinct(), "personal")
    return stored(unknown.join(values, "value", "left_semi").groupBy("key").agg(F.array_sort(F.collect_set("span")).alias("found")), "personal")


def personal_spans(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (doc_id, text).

    Returns doc_id, the number of spans of each known form (n_email, n_ip,
    n_card, n_phone), base_sha256 of the known spans, spans, and n_identifier.
    Spans read ``kind:start:end`` in characters, end exclusive, by start and then
    kind, joined by commas.  Null texts count as empty; repeated rows each get
    their row."""
    notes = annotated(docs)
    rows = notes.join(found_identifiers(docs, notes), "key", "left")
    rows = rows.withColumn("found", F.concat("parts", F.coalesce("found", F.array().cast(NO_SPANS))))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return rows.select("doc_id", *map(count, FORMS), F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
                       listed(F.array_sort(F.concat("known", "found"))).alias("spans"), F.size("found").cast("bigint").alias("n_identifier"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; spans
    that overlap are replaced together, under the name of the first."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"), F.array().cast("array<string>").alias("parts"))

    def step(so_far: Column, span: Column) -> Column:
        new = F.concat(F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"]), F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        apart, full = span["start"] >= so_far["at"], F.length(so_far["done"]) >= TEXT_HELD
        done = F.when(apart & full, new).when(apart, F.concat(so_far["done"], new)).otherwise(so_far["done"])
        parts = F.when(apart & full, F.concat(so_far["parts"], F.array(so_far["done"]))).otherwise(so_far["parts"])
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), done.alias("done"), parts.alias("parts"))

    return F.aggregate(spans, start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), s["done"], F.substring(text, s["at"] + 1, F.length(text))))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` masked.  Column n_chars, if
    there is one, is brought up to date for the texts that change."""
    found = found_identifiers(docs, annotated(docs)).withColumnsRenamed({"key": "_key", "found": "_found"})
    rows = with_known_spans(docs).join(found, F.xxhash64("doc_id", "_text") == F.col("_key"), "left")
    rows = rows.withColumn("_spans", F.array_sort(F.concat("_known", "_parts", F.coalesce("_found", F.array().cast(NO_SPANS)))))
    changed = F.size("_spans") > 0
    rows = rows.withColumn("text", F.when(changed, masked(F.col("text"), F.col("_spans"))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return rows.select(docs.columns)
