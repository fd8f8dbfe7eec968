"""Client records that belong to the same person."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.operators.groups import linked_groups


def client_identity_groups(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``client_id, group_id, group_size`` for every client.

    Clients that share a person code, an e-mail address or a phone number, in
    any contact record of theirs, form a group, and so do those that such
    links chain together. Outer spaces and the case of e-mail addresses are
    ignored; empty values link nobody. A group is known by its smallest id.
    """
    clients = tables["bank_clients"].select("client_id", "person_code")
    contacts = tables["client_contacts"].join(clients.select("client_id"), "client_id", "left_semi")

    def links(rows: DataFrame, kind: str, value) -> DataFrame:
        named = rows.select(F.col("client_id").alias("member"), F.trim(value).alias("value")).where("value != ''")
        return named.select("member", F.concat(F.lit(f"{kind}:"), "value").alias("value"))

    found = links(clients, "code", F.col("person_code")).union(links(contacts, "mail", F.lower("email"))).union(links(contacts, "phone", F.col("phone")))
    groups = clients.join(linked_groups(found), F.col("client_id") == F.col("member"), "left")
    groups = groups.select("client_id", F.coalesce("first", "client_id").alias("group_id"))
    return groups.join(groups.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select("client_id", "group_id", "group_size")
