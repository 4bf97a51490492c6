"""Rule tables as parameters.

Word lists, city rules and specialty keywords are small configuration
tables.  They are read once, ordered by priority and turned
into column expressions (ordered ``CASE`` chains and regular expressions),
so the cleaning of a row runs inside whole-stage code generation without a
join or a Python call.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from docsnap.sources import tables


@dataclass(frozen=True)
class NameWords:
    """Word lists for name cleaning, each in priority order."""

    words: dict[str, list[str]] = field(default_factory=dict)

    def get(self, kind: str) -> list[str]:
        return list(self.words.get(kind, []))


@dataclass(frozen=True)
class CityRules:
    """Ordered (pattern, value) rules per kind: detect, alias, prefix."""

    rules: dict[str, list[tuple[str, str]]] = field(default_factory=dict)

    def get(self, kind: str) -> list[tuple[str, str]]:
        return list(self.rules.get(kind, []))


def name_words_from(df: DataFrame) -> NameWords:
    """Word lists from a name_words table, in priority order."""
    rows = df.select("word_kind", "word", "priority").distinct().collect()
    out: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        out.setdefault(r.word_kind, []).append((r.priority, r.word))
    return NameWords({k: [w for _, w in sorted(v)] for k, v in out.items()})


def city_rules_from(df: DataFrame) -> CityRules:
    """City rules from a city_rules table, in priority order."""
    rows = df.select("rule_kind", "priority", "pattern", "value").distinct().collect()
    out: dict[str, list[tuple[int, str, str]]] = {}
    for r in rows:
        out.setdefault(r.rule_kind, []).append((r.priority, r.pattern, r.value))
    return CityRules({k: [(p, v) for _, p, v in sorted(lst)] for k, lst in out.items()})


def specialty_rules_from(df: DataFrame) -> list[tuple[str, str]]:
    """(keyword, category) pairs from a specialty_rules table, in priority
    order.
    """
    rows = df.select("priority", "keyword", "category").distinct().collect()
    return [(r.keyword, r.category) for r in sorted(rows, key=lambda r: (r.priority, r.keyword))]


def load_name_words(spark: SparkSession, data_dir: str) -> NameWords:
    """Word lists of ``data_dir``."""
    return name_words_from(tables.name_words(spark, data_dir))


def load_city_rules(spark: SparkSession, data_dir: str) -> CityRules:
    """City rules of ``data_dir``."""
    return city_rules_from(tables.city_rules(spark, data_dir))


def load_specialty_rules(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    """Specialty rules of ``data_dir``."""
    return specialty_rules_from(tables.specialty_rules(spark, data_dir))
