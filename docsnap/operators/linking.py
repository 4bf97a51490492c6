"""Group listings into presumed persons by shared contacts.

Listings (platform id, practitioner id) are linked when any of their rows
share a phone number or an email; persons are the connected components.
The graph is bipartite (listing - contact), so a contact shared by millions
of listings costs one row per listing, never one per pair.  Components are
found by passing on the least label: every listing starts with its own label,
and in each round a contact takes the least label of its listings.  A listing
takes the least label of its contacts and hands it to the listing that its
old label names, so whole groups join at once and long chains take few rounds;
then every label skips to the label of its own listing.  Rounds stop when no
label changes;
each round's labels are checkpointed to the shared checkpoint folder so the
plan does not grow with the number of rounds and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsnap.functions.text import py_strip
from docsnap.operators.dimensions import PLACEHOLDER
from docsnap.operators.snapshots import latest_snapshot
from docsnap.schemas import LISTING_COLUMNS
from docsnap.session import checkpoint_root


def contacts(snapshot: DataFrame, separator: str = ", ") -> DataFrame:
    """(node, contact) pairs: each non-blank trimmed phone between separators,
    and the trimmed lower-cased email."""
    node = F.concat_ws("|", F.col("platform.id"), F.col("practitioner_id"))
    phones = snapshot.select(
        node.alias("node"),
        F.explode(F.split(F.coalesce(F.col("phone"), F.lit("")), separator)).alias("c"),
    ).select("node", py_strip(F.col("c")).alias("contact"))
    emails = snapshot.select(
        node.alias("node"), F.lower(py_strip(F.col("email"))).alias("contact")
    )
    tagged = phones.select("node", F.concat(F.lit("tel:"), "contact").alias("contact"),
                           (F.col("contact") != "").alias("_ok"))
    tagged = tagged.unionByName(
        emails.select("node", F.concat(F.lit("mail:"), "contact").alias("contact"),
                      (F.coalesce(F.col("contact"), F.lit("")) != "").alias("_ok"))
    )
    return tagged.where("_ok").select("node", "contact").distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Least node label of each node's component in the bipartite graph
    ``edges`` (node, contact).  ``nodes`` has column ``node``."""
    spark = nodes.sparkSession
    checkpoint_root(spark)
    edges = edges.checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    while True:
        contact_label = edges.join(labels, "node").groupBy("contact").agg(F.min("label").alias("cl"))
        via_contacts = edges.join(contact_label, "contact").groupBy("node").agg(F.min("cl").alias("nl"))
        seen = labels.join(via_contacts, "node", "left").select(
            "node", "label", F.least("label", F.coalesce("nl", "label")).alias("seen")
        )
        hooks = seen.groupBy("label").agg(F.min("seen").alias("hook")).select(F.col("label").alias("node"), "hook")
        step = seen.join(hooks, "node", "left").select(
            "node", F.least("seen", F.coalesce("hook", "seen")).alias("label")
        ).checkpoint()
        jumped = step.alias("a").join(
            step.select(F.col("node").alias("_n"), F.col("label").alias("_jl")),
            F.col("a.label") == F.col("_n"), "left",
        ).select("node", F.least(F.col("a.label"), F.coalesce(F.col("_jl"), F.col("a.label"))).alias("label"))
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "node").where(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def link_by_contact(history: DataFrame) -> DataFrame:
    """Presumed person of every listing of the latest snapshot: the least
    'platform|practitioner' key of its component, and the component size."""
    snapshot = latest_snapshot(history).select("platform", "practitioner_id", "phone", "email")
    nodes = snapshot.select(
        F.col("platform.id").alias("platform_id"), "practitioner_id",
        F.concat_ws("|", F.col("platform.id"), F.col("practitioner_id")).alias("node"),
    ).distinct()
    labels = connected_components(nodes.select("node"), contacts(snapshot))
    sized = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return nodes.join(labels, "node").join(sized, "label").select(
        "platform_id", "practitioner_id", F.col("label").alias("person"), "group_size"
    )


def persons_by_platform_count(linked: DataFrame) -> DataFrame:
    """How many presumed persons are listed on 1, 2, ... platforms: the
    linked listings (person, platform_id) reduced per person, then counted
    per number of platforms."""
    per_person = linked.groupBy("person").agg(F.count_distinct("platform_id").alias("platforms"))
    return per_person.groupBy(F.col("platforms").cast("int").alias("platforms")).agg(
        F.count(F.lit(1)).cast("bigint").alias("persons")
    )


def last_listing_states(history: DataFrame) -> DataFrame:
    """Every listing ever stored with its row in the newest snapshot that has
    it, whatever its status; of several rows the greatest."""
    newest = history.groupBy(F.col("platform.id").alias("_platform"), "practitioner_id").agg(
        F.max(F.struct("snapshot_ts", F.struct(*LISTING_COLUMNS).alias("row"))).alias("newest"))
    return newest.select("newest.row.*")


def person_directory(history: DataFrame) -> DataFrame:
    """One record per presumed person over everything ever stored.

    Listings that share a phone number or an email, directly or through others,
    are one person.  Their last states are merged: person (the least
    'platform|practitioner' key), listings, full_name (that of the newest
    listing), and the distinct platforms, phones, emails, cities and
    specialties, sorted and joined by '|'.  Values are reduced to distinct ones
    before they are gathered, so a contact that many listings share costs one
    value."""
    checkpoint_root(history.sparkSession)
    states = last_listing_states(history).withColumn("node", F.concat_ws("|", "platform.id", "practitioner_id")).checkpoint()
    reached = contacts(states, separator=",")
    persons = connected_components(states.select("node"), reached).withColumnRenamed("label", "person")
    size = persons.groupBy("person").agg(F.count(F.lit(1)).alias("listings"))

    kept = lambda column: F.when(F.col(column) != PLACEHOLDER, F.col(column))
    labels = F.array(*[F.struct(F.lit(name).alias("kind"), kept(f"{column}.label").alias("value"))
                       for name, column in (("platforms", "platform"), ("cities", "city"), ("specialties", "specialty"))])
    kinds = F.when(F.col("contact").startswith("tel:"), "phones").otherwise("emails")
    found = states.select("node", F.inline(labels)).where("value is not null").unionByName(
        reached.select("node", kinds.alias("kind"), F.regexp_replace("contact", "^[a-z]+:", "").alias("value")))
    distinct = found.join(persons, "node").select("person", "kind", "value").distinct()
    merged = distinct.groupBy("person").pivot("kind", ["platforms", "phones", "emails", "cities", "specialties"]).agg(
        F.array_join(F.array_sort(F.collect_list("value")), "|"))
    names = states.join(persons, "node").groupBy("person").agg(
        F.max(F.struct("snapshot_ts", F.concat_ws(" ", "first_name", "last_name").alias("full_name"))).alias("newest"))
    whole = size.join(names, "person").join(merged, "person", "left")
    return whole.select("person", "listings", F.col("newest.full_name").alias("full_name"), *[
        F.coalesce(name, F.lit("")).alias(name) for name in ("platforms", "phones", "emails", "cities", "specialties")])
