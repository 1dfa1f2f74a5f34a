"""Identity resolution: group renter ids that share a phone number or email address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.functions.contacts import normalize_email, phone_digits
from rekindle.operators.audience import get_suppressed_renters
from rekindle.operators.components import connected_components
from rekindle.operators.joins import lookup_join


def build_contact_edges(profiles: DataFrame) -> DataFrame:
    """Build an edge from each renter with a shared contact to the minimum renter id sharing it.

    This gives the same components as linking every pair but needs only one edge per renter and contact,
    even for a placeholder number that appears in a large share of profiles.
    """
    contacts = (
        profiles.filter(F.col("renter_id").isNotNull())
        .select(
            "renter_id",
            F.posexplode(F.array(phone_digits(), normalize_email())).alias(
                "kind", "contact"
            ),
        )
        .filter(F.col("contact").isNotNull())
        .distinct()
    )
    shared_contacts = (
        contacts.groupBy("contact", "kind")
        .agg(F.min("renter_id").alias("lowest"), F.max("renter_id").alias("highest"))
        .filter(F.col("lowest") != F.col("highest"))
    )
    return lookup_join(contacts, shared_contacts, "contact", "kind").select(
        "renter_id", "lowest"
    )


def build_identity_groups(profiles: DataFrame, suppressions: DataFrame) -> DataFrame:
    """Return each renter id with its group's minimum id and size, and whether any member is suppressed."""
    components = connected_components(build_contact_edges(profiles)).toDF(
        "renter_id", "group_id"
    )
    suppressed = get_suppressed_renters(suppressions).withColumn(
        "suppressed", F.lit(True)
    )
    group_stats = (
        components.join(suppressed, "renter_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_size"),
            F.bool_or("suppressed").alias("group_suppressed"),
        )
    )
    return (
        profiles.select("renter_id")
        .dropna()
        .distinct()
        .join(suppressed, "renter_id", "left")
        .join(lookup_join(components, group_stats, "group_id"), "renter_id", "left")
        .select(
            "renter_id",
            F.coalesce("group_id", "renter_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.coalesce("group_suppressed", "suppressed", F.lit(False)).alias(
                "group_suppressed"
            ),
        )
    )
