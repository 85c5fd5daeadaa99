"""Identity resolution: cluster records by person and build one master record per cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.profile import email_key, phone_key
from rosterline.operators.components import connected_components
from rosterline.operators.joins import join_lookup
from rosterline.operators.latest import timestamped_value
from rosterline.session import IntermediateStore, cached, materialize
from rosterline.sinks.warehouse import Replace, Warehouse

MASTER_TABLE = "golden_people"
CLUSTERS_TABLE = "record_clusters"

_IDENTIFIERS = ["login_uuid", "email_key", "cell_key"]

# Master table columns whose values are selected independently, mapped to their source columns in the flat table.
_MASTER_COLUMNS = {
    "first_name": "name_first",
    "last_name": "name_last",
    "email": "email",
    "phone": "phone",
    "cell": "cell",
}


def with_clusters(people: DataFrame, *columns: str) -> DataFrame:
    """Select ``record_id`` and ``columns``, adding ``cluster_id``, ``cluster_records`` and ``cluster_accounts``.

    A cluster is a set of records transitively connected by a shared account, email or cell number. Its ID is its
    minimum ``record_id``. Duplicate rows are preserved but counted once.

    Records with the same three identifiers form one node, which is linked only to the minimum node sharing each
    identifier. This limits the graph to three edges per node, regardless of how many records share a value.
    """
    records = people.withColumns(
        {"email_key": email_key(F.col("email")), "cell_key": phone_key(F.col("cell"))}
    )
    records = records.select("record_id", *_IDENTIFIERS, *columns)
    with IntermediateStore(people.sparkSession) as scratch:
        nodes = scratch.store(
            records.groupBy(*_IDENTIFIERS)
            .agg(
                F.min("record_id").alias("node"),
                F.count_distinct("record_id").alias("records"),
            )
            .dropna("all", subset=_IDENTIFIERS)
        )
        components = connected_components(_build_edges(nodes), scratch.store)
        component_id = F.coalesce("component", "node")
        labeled = scratch.store(
            nodes.join(components, "node", "left").withColumn("component", component_id)
        )
        clusters = labeled.groupBy("component").agg(
            F.min("node").alias("cluster_id"),
            F.sum("records").alias("cluster_records"),
            F.count_distinct("login_uuid").alias("cluster_accounts"),
        )
        # Single-record clusters need no lookup.
        multi_record_clusters = clusters.filter("cluster_records > 1")
        cluster_lookup = materialize(
            join_lookup(
                labeled.select(*_IDENTIFIERS, "component"),
                multi_record_clusters,
                ["component"],
                "inner",
            )
        )
    return join_lookup(records, cluster_lookup, _IDENTIFIERS).selectExpr(
        "record_id",
        *columns,
        "coalesce(cluster_id, record_id) AS cluster_id",
        "coalesce(cluster_records, 1) AS cluster_records",
        "coalesce(cluster_accounts, IF(login_uuid IS NULL, 0, 1)) AS cluster_accounts",
    )


def write_master_records(people: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Atomically overwrite the master table (one row per cluster) and the ``record_id`` to ``cluster_id`` mapping.

    Each name, email and phone number is the latest non-null, non-empty value in the cluster.
    """
    with cached(
        with_clusters(people, "fetched_at", *_MASTER_COLUMNS.values())
    ) as records:
        records.count()
        master = records.groupBy("cluster_id").agg(
            F.max("cluster_records").alias("records"),
            F.max("cluster_accounts").alias("accounts"),
            F.max("fetched_at").alias("last_seen"),
            *(
                F.max(timestamped_value(source))["value"].alias(name)
                for name, source in _MASTER_COLUMNS.items()
            ),
        )
        members = records.select("record_id", "cluster_id").distinct()
        return warehouse.commit(
            {MASTER_TABLE: Replace(master), CLUSTERS_TABLE: Replace(members)}
        )


def _build_edges(nodes: DataFrame) -> DataFrame:
    """Build an edge from each node to the minimum node sharing each of its identifiers, excluding self-loops."""
    identifiers = nodes.unpivot("node", _IDENTIFIERS, "kind", "value").filter(
        "value IS NOT NULL"
    )
    min_nodes = identifiers.groupBy("kind", "value").agg(
        F.min("node").alias("target"), F.count("*").alias("holders")
    )
    edges = join_lookup(
        identifiers, min_nodes.filter("holders > 1"), ["value", "kind"], "inner"
    )
    return edges.filter("node <> target").selectExpr("node AS source", "target")
