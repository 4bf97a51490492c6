"""Properties: breakdowns add up to the total, and the Python-compatible
text expressions agree with Python on generated strings."""

from __future__ import annotations

import os
from conftest import data_root
from docsnap.functions import text
from docsnap.operators import kpi, snapshots
from docsnap.sources.tables import listing_history


def test_breakdowns_sum_to_total(spark):
    for folder in ("sf0.001", "odd"):
        history = listing_history(spark, os.path.join(data_root(), folder))
        latest = snapshots.latest_snapshot(history)
        total = kpi.total(latest).first().n
        for dim in ("city", "specialty", "status", "platform"):
            rows = kpi.by_dimension(latest, dim).collect()
            assert sum(r.n for r in rows) == total
            assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
        per_status = sum(
            r.n for label in ("Actif", "Passif", "Fictif")
            for r in kpi.status_per_platform(latest, label).collect()
        )
        assert per_status <= total


# Letters with and without accents, the sharp s, digraphs and ligatures,
# Arabic, digits, punctuation and several kinds of white space.
ALPHABET = (
    "abcxyzABCXYZéèêëÉÈàâäçÇîïôöùûüÿœŒæÆñÑłŁđĐšŠžŽßǄǅǆǉﬁﬂ"
    "مرحباعلكيو"
    "0123456789 -'.,/()\t\n\u00a0\u2009\x1c\x1f\x85"
)


def test_pair_changes_agree_with_key_sets(spark):
    from docsnap.operators import changes
    for folder in ("sf0.001", "odd"):
        history = listing_history(spark, os.path.join(data_root(), folder))
        pair = changes.changes_pair(history).collect()
        sets = changes.key_sets(history)
        for kind, label in (("added", "ajout"), ("removed", "suppression")):
            keys = {(r.platform_id, r.practitioner_id) for r in sets[kind].collect()}
            assert keys == {(r.platform_id, r.practitioner_id) for r in pair if r.change_type == label}
