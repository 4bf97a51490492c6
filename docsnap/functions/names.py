"""Person-name expressions: civility, name cleaning, entity type, first and
last name split, and tidying of name parts.

Words match as whole words ignoring case (Unicode-aware ``(?iU)``
regular expressions), the way the listing sites' names were historically
cleaned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsnap.functions.rules import NameWords
from docsnap.functions.text import WS, collapse_ws, py_strip, py_title, quote_regex

# Noise words that are removed only when they follow another word
# ('Centre Dental' loses 'Dental', 'Dental Atlas' keeps it).
NOISE_AFTER_WORD_ONLY = ("Dental",)
# Establishment words that do not trigger the "Dr <establishment>" case.
NOT_AFTER_DR = ("laser",)
# Whole tokens dropped from a name by the stop-token variant of cleaning.
STOP_TOKENS = ("dr", "docteur", ".")


def _alt(words: list[str]) -> str:
    return "|".join(quote_regex(w) for w in words)


def _word(word: str) -> str:
    return rf"(?iUs)\b{quote_regex(word)}\b"


def civility(full_name: Column, civilities: list[str]) -> Column:
    """First white-space-separated token of the trimmed name when it is one
    of ``civilities`` (case-sensitive), else ''."""
    first = F.get(F.split(py_strip(full_name), rf"(?U){WS}+"), 0)
    return F.when(first.isin(civilities), first).otherwise(F.lit(""))


def minus_noise(text: Column, noise: list[str]) -> Column:
    """Delete noise words, then collapse spaces and trim."""
    plain = [w for w in noise if w not in NOISE_AFTER_WORD_ONLY]
    after = [w for w in noise if w in NOISE_AFTER_WORD_ONLY]
    parts = []
    if plain:
        parts.append(rf"\b(?:{_alt(plain)})\b")
    if after:
        parts.append(rf"\b\s(?:{_alt(after)})\b")
    if not parts:
        return collapse_ws(text)
    return collapse_ws(F.regexp_replace(text, "(?iU)" + "|".join(parts), ""))


def _from_first_given(text: Column, given: list[str]) -> Column:
    """Text from the first given name of the list (its leftmost occurrence)
    onward; null when no given name occurs."""
    out = F.lit(None).cast("string")
    for g in reversed(given):
        out = F.when(
            text.rlike(_word(g)),
            F.regexp_extract(text, rf"(?iUs)^.*?(\b{quote_regex(g)}\b.*)$", 1),
        ).otherwise(out)
    return out


def with_clean_name(df: DataFrame, src: str, out: str, words: NameWords) -> DataFrame:
    """Add column ``out``: the person's name isolated from ``src``.

    Collapse white space and trim, then the first case that applies:
    blank gives 'Inconnu'; 'Dr' right before an establishment word (other
    than laser) gives the text from the first known given name onward (null
    if none); otherwise, with E the first establishment word of the list
    present and the leftmost title of the text: a title after E gives the
    text after that title, a title before E the text before E, no title and
    a known given name after E the text from that name onward, and E alone
    the unchanged text.  Without an establishment word the text loses its
    noise words.  Every extracted part loses its noise words.

    Intermediate values are separate columns so that no large expression
    is repeated inside another.
    """
    est = words.get("establishment")
    given = words.get("given_name")
    noise = words.get("noise")
    titles = words.get("title")
    t = F.col("_cn_t")
    staged = df.withColumn("_cn_t", collapse_ws(F.col(src)))
    dr_words = [w for w in est if w.lower() not in NOT_AFTER_DR]
    title_re = rf"(?iUs)\b(?:{_alt(titles)})\b" if titles else None
    staged = staged.withColumn(
        "_cn_dr", t.rlike(rf"(?iU)\bDr\s+(?:{_alt(dr_words)})\b") if dr_words else F.lit(False)
    ).withColumn(
        "_cn_tp", F.regexp_instr(t, F.lit(title_re)) if title_re else F.lit(0)
    ).withColumn(
        "_cn_after_title",
        F.regexp_extract(t, rf"(?iUs)^.*?\b(?:{_alt(titles)})\b(.*)$", 1) if titles else F.lit(""),
    )
    # The first establishment word of the list present, with its position
    # and the text before and after its leftmost occurrence.
    e_word = F.lit(None).cast("string")
    for e in reversed(est):
        e_word = F.when(t.rlike(_word(e)), F.lit(e)).otherwise(e_word)
    staged = staged.withColumn("_cn_e", e_word)
    e_pos, before, after = F.lit(0), F.lit(""), F.lit("")
    for e in reversed(est):
        hit = F.col("_cn_e") == e
        e_pos = F.when(hit, F.regexp_instr(t, F.lit(_word(e)))).otherwise(e_pos)
        before = F.when(hit, F.regexp_extract(t, rf"(?iUs)^(.*?)\b{quote_regex(e)}\b", 1)).otherwise(before)
        after = F.when(hit, F.regexp_extract(t, rf"(?iUs)^.*?\b{quote_regex(e)}\b(.*)$", 1)).otherwise(after)
    staged = staged.withColumn("_cn_ep", e_pos).withColumn("_cn_before", before).withColumn(
        "_cn_after", py_strip(after)
    )
    staged = staged.withColumn("_cn_given_all", _from_first_given(t, given)).withColumn(
        "_cn_given_after", _from_first_given(F.col("_cn_after"), given)
    )
    tp, ep = F.col("_cn_tp"), F.col("_cn_ep")
    with_e = (
        F.when((tp > 0) & (tp > ep), minus_noise(F.col("_cn_after_title"), noise))
        .when((tp > 0) & (tp < ep), minus_noise(F.col("_cn_before"), noise))
        .when(F.col("_cn_given_after").isNotNull(), minus_noise(F.col("_cn_given_after"), noise))
        .otherwise(t)
    )
    result = (
        F.when(t == "", F.lit("Inconnu"))
        .when(F.col("_cn_dr"), minus_noise(F.col("_cn_given_all"), noise))
        .when(F.col("_cn_e").isNotNull(), with_e)
        .otherwise(minus_noise(t, noise))
    )
    staged = staged.withColumn(out, F.when(F.col(src).isNull(), F.lit(None)).otherwise(result))
    return staged.drop(*[c for c in staged.columns if c.startswith("_cn_")])


def with_entity_type(df: DataFrame, src: str, out: str, words: NameWords) -> DataFrame:
    """Add column ``out``: 'Inconnu' for a blank name; 'Etablissement' when
    an establishment word is present without a 'Dr <establishment>' form,
    without any title and without a known given name after the first listed
    establishment word present; otherwise 'Medecin'."""
    est = words.get("establishment")
    given = words.get("given_name")
    titles = words.get("title")
    t = F.col("_et_t")
    staged = df.withColumn("_et_t", collapse_ws(F.col(src)))
    dr_words = [w for w in est if w.lower() not in NOT_AFTER_DR]
    dr_est = t.rlike(rf"(?iU)\bDr\s+(?:{_alt(dr_words)})\b") if dr_words else F.lit(False)
    has_title = t.rlike(rf"(?iUs)\b(?:{_alt(titles)})\b") if titles else F.lit(False)
    after = F.lit(None).cast("string")
    for e in reversed(est):
        after = F.when(
            t.rlike(_word(e)), F.regexp_extract(t, rf"(?iUs)^.*?\b{quote_regex(e)}\b(.*)$", 1)
        ).otherwise(after)
    staged = staged.withColumn("_et_after", after)
    no_given_after = _from_first_given(F.col("_et_after"), given).isNull()
    is_est = F.col("_et_after").isNotNull() & ~dr_est & ~has_title & no_given_after
    staged = staged.withColumn(
        out,
        F.when(t == "", F.lit("Inconnu")).when(is_est, F.lit("Etablissement")).otherwise(F.lit("Medecin")),
    )
    return staged.drop("_et_t", "_et_after")


def with_split_name(df: DataFrame, src: str, first_out: str, last_out: str, words: NameWords) -> DataFrame:
    """Add first and last name columns split from ``src``.

    Null-like names give two blanks.  Otherwise dots are removed, the name
    is title-cased and split on white space; the first name is an optional
    leading particle plus a listed compound of two, else three, tokens, else
    one token; the rest is the last name."""
    particles = [w.lower() for w in words.get("particle")]
    compounds = [w.lower() for w in words.get("compound")]
    comp2 = [c for c in compounds if len(c.split()) == 2]
    comp3 = [c for c in compounds if len(c.split()) == 3]
    staged = df.withColumn("_sn_s", py_strip(F.col(src)))
    s = F.col("_sn_s")
    staged = staged.withColumn(
        "_sn_null", s.isNull() | (s == "") | F.lower(s).isin("nan", "none")
    ).withColumn(
        "_sn_toks",
        F.filter(F.split(py_title(F.regexp_replace(s, r"\.", "")), rf"(?U){WS}+"), lambda x: x != ""),
    )
    toks = F.col("_sn_toks")
    n = F.size(toks)
    has_particle = (n >= 2) & F.lower(F.get(toks, 0)).isin(particles) if particles else F.lit(False)
    staged = staged.withColumn("_sn_start", F.when(has_particle, 2).otherwise(1))
    start = F.col("_sn_start")

    def joined(k: int) -> Column:
        return F.lower(F.array_join(F.slice(toks, start, F.lit(k)), " "))

    avail = n - start + 1
    c2 = (avail >= 2) & joined(2).isin(comp2) if comp2 else F.lit(False)
    c3 = (avail >= 3) & joined(3).isin(comp3) if comp3 else F.lit(False)
    staged = staged.withColumn("_sn_len", (start - 1) + F.when(c2, 2).when(c3, 3).otherwise(1))
    first_len = F.col("_sn_len")
    first = F.array_join(F.slice(toks, F.lit(1), first_len), " ")
    last = F.array_join(F.slice(toks, first_len + 1, F.greatest(n - first_len, F.lit(0))), " ")
    blank = F.col("_sn_null") | (n == 0)
    staged = staged.withColumn(
        first_out, F.when(blank, F.lit("")).when(n == 1, F.get(toks, 0)).otherwise(first)
    ).withColumn(
        last_out, F.when(blank | (n == 1), F.lit("")).otherwise(last)
    )
    return staged.drop("_sn_s", "_sn_null", "_sn_toks", "_sn_start", "_sn_len")


def tidy_name(value: Column) -> Column:
    """Title case, hyphens to spaces, and adjacent repeated words collapsed
    ('jean-pierre exemple exemple' -> 'Jean Pierre Exemple')."""
    words = F.filter(
        F.split(F.regexp_replace(py_strip(py_title(value)), "-", " "), rf"(?U){WS}+"),
        lambda x: x != "",
    )
    kept = F.filter(words, lambda x, i: (i == 0) | (x != F.get(words, i - 1)))
    return F.array_join(kept, " ")



def drop_stop_tokens(value: Column, tokens: tuple[str, ...] = STOP_TOKENS) -> Column:
    """Remove the whole white-space-separated tokens 'dr', 'docteur' and '.'
    (ignoring case) and join the rest with single spaces."""
    words = F.split(py_strip(value), rf"(?U){WS}+")
    kept = F.filter(words, lambda w: (w != "") & ~F.lower(w).isin(list(tokens)))
    return F.array_join(kept, " ")
