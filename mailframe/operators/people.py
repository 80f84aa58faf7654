"""Traffic per person, whatever addresses and display names the person goes by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailframe.functions.text import strip_whitespace
from mailframe.operators.graph import connected_components


def known_people(contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """People of an address book: ``(address, person)`` and ``(name, person)``.

    Entries of ``contacts(name, addresses)`` that share an address, also through
    other entries, describe one person, labelled by the smallest address.  Names
    and addresses are stripped; blank ones are ignored, and so are entries
    without an address.  Only names that one person alone has are listed.
    """
    addresses = F.array_distinct(F.filter(F.transform("addresses", strip_whitespace), lambda a: a != ""))
    entries = contacts.select(strip_whitespace("name").alias("name"), addresses.alias("known")).where(F.size("known") > 0)
    links = entries.select(F.get("known", F.lit(0)).alias("src"), F.explode("known").alias("dst"))
    people = connected_components(links.select(F.col("dst").alias("id")).distinct(), links).toDF("address", "person")
    named = entries.where(F.col("name") != "").select("name", F.get("known", F.lit(0)).alias("address")).distinct()
    names = (
        named.join(people, "address").groupBy("name").agg(F.min("person").alias("person"), F.max("person").alias("other"))
        .where(F.col("person") == F.col("other")).select("name", "person")
    )
    return people, names


def people_traffic(deliveries: DataFrame, contacts: DataFrame) -> DataFrame:
    """Distinct messages sent and received per person: ``(person, known_as, sent, received)``.

    A sender or recipient is the person with that address, else with the address
    in angle brackets at its end, else the only person with that name, else
    someone of its own.  ``known_as`` lists the strings that stand for a person.
    """
    people, names = known_people(contacts)
    either = F.explode(F.array(
        F.struct(F.col("sender").alias("known_as"), F.lit(1).alias("sent"), F.lit(0).alias("received")),
        F.struct(F.col("recipient").alias("known_as"), F.lit(0).alias("sent"), F.lit(1).alias("received"))))
    uses = (
        deliveries.select("id", either.alias("use")).select("id", "use.*").where(F.col("known_as") != "")
        .groupBy("known_as", "id").agg(F.max("sent").alias("sent"), F.max("received").alias("received"))
    )
    bracketed = F.regexp_extract("known_as", "<([^<]*)>\\z", 1)
    strings = uses.select("known_as").distinct().withColumn(
        "bracketed", F.when(bracketed != "", bracketed).otherwise(F.col("known_as")))
    labels = (
        strings.join(people.toDF("known_as", "by_address"), "known_as", "left")
        .join(people.toDF("bracketed", "by_bracketed"), "bracketed", "left")
        .join(names.toDF("known_as", "by_name"), "known_as", "left")
        .select("known_as", F.coalesce("by_address", "by_bracketed", "by_name", "known_as").alias("person"))
    )
    # Per message first, so that a busy person's messages are spread before the last sum.
    counts = (
        uses.where(F.col("id").isNotNull()).join(labels, "known_as")
        .groupBy("person", "id").agg(F.max("sent").alias("sent"), F.max("received").alias("received"))
        .groupBy("person").agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))
    )
    known = labels.groupBy("person").agg(F.array_sort(F.collect_set("known_as")).alias("known_as"))
    return known.join(counts, "person", "left").select(
        "person", "known_as", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("sent", "received")))
