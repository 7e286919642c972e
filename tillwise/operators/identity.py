"""Identity resolution for customer accounts that belong to the same person or household."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, nullif, translate, trim

from tillwise.functions.text_rules import PLACEHOLDER_PHONE
from tillwise.plans.graphs import connected_components
from tillwise.plans.skew import with_group_totals
from tillwise.plans.staging import stage


def resolve_identities(personal_data: DataFrame) -> DataFrame:
    """Link customers by shared email or phone, and return each with the minimum id and size of their component."""
    components = stage(
        connected_components(_build_contact_edges(personal_data)), "members"
    )
    aggregations = {"identity_id": (F.min, "node"), "identity_size": (F.sum, lit(1))}
    identities = with_group_totals(
        components, "component", "node", **aggregations
    ).withColumnRenamed("node", "customer_id")
    return personal_data.join(identities, "customer_id", "left").select(
        "customer_id",
        coalesce("identity_id", "customer_id").alias("identity_id"),
        coalesce("identity_size", lit(1)).alias("identity_size"),
    )


def _build_contact_edges(personal_data: DataFrame) -> DataFrame:
    """Link customers sharing a contact to the minimum customer id among them, keeping the edge count linear."""
    normalised = personal_data.select(
        "customer_id",
        translate(
            trim("customer_primary_email"), ascii_uppercase, ascii_lowercase
        ).alias("email"),
        nullif(trim("customer_primary_phone"), lit(PLACEHOLDER_PHONE)).alias("phone"),
    )
    contacts = normalised.unpivot(
        "customer_id", ["email", "phone"], "kind", "contact"
    ).filter(col("contact") != "")
    contacts = contacts.withColumn("contact", concat_ws(":", "kind", "contact"))
    aggregations = {"target": (F.min, "customer_id"), "holders": (F.sum, lit(1))}
    edges = with_group_totals(
        contacts, "contact", "customer_id", col("holders") > 1, **aggregations
    )
    return edges.select(col("customer_id").alias("source"), "target")
