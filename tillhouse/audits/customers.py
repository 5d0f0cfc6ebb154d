"""Customer audits for what overwriting merges hide: prior versions, source deletions and duplicate identities."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.parsing import parse_column
from tillhouse.functions.sql import labels_where, alias_columns, with_columns
from tillhouse.functions.text import is_email, is_not_blank, is_one_of, lower_trimmed
from tillhouse.history.completeness import cast_to_history_schema
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.quality.checks import get_latest_rows, get_valid_rows
from tillhouse.registry import CUSTOMERS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Tables
from tillhouse.star.model import CUSTOMER

_ATTRIBUTES = f"struct({', '.join(CUSTOMER.attributes)})"


def customer_versions(tables: Tables, now: datetime) -> DataFrame:
    """Build SCD Type 2 versions of each customer from history and all runs, with validity ranges given as run IDs.

    A customer has one history row and at most one valid row per run, which bounds the window partition size.
    """
    history_df = tables.read(CUSTOMERS.history_table).selectExpr(
        "customer_id", f"{_ATTRIBUTES} AS attributes"
    )
    incoming_df = cast_to_history_schema(
        get_valid_rows(tables, CUSTOMERS, now), CUSTOMERS
    ).selectExpr(
        "customer_id",
        f"{_ATTRIBUTES} AS attributes",
        "pipeline_run_id AS valid_from_run",
    )
    window_clause = (
        "OVER (PARTITION BY customer_id ORDER BY valid_from_run NULLS FIRST)"
    )
    combined_df = with_columns(
        union_all([history_df, incoming_df]),
        previous=f"lag(attributes) {window_clause}",
    )
    return combined_df.filter("attributes IS DISTINCT FROM previous").selectExpr(
        "customer_id",
        f"CAST(row_number() {window_clause} AS BIGINT) AS version",
        "attributes.*",
        "valid_from_run",
        f"lead(valid_from_run) {window_clause} AS valid_to_run",
        f"lead(valid_from_run) {window_clause} IS NULL AS is_current",
    )


def full_load_comparison(tables: Tables) -> DataFrame:
    """Compare the latest full load with history and return customers that are NEW, CHANGED or GONE.

    Merges never delete rows, so this is the only place where customers removed from the source are reported.
    """
    full_loads_df = materialize(
        get_latest_rows(tables, CUSTOMERS)
        .filter(f"{is_not_blank('customer_id')} AND {is_one_of('load_type', ['FULL'])}")
        .select(
            "pipeline_run_id",
            "customer_id",
            *alias_columns(
                **{name: parse_column(name) for name in CUSTOMER.attributes}
            ),
        )
    )
    (latest_run_id,) = full_loads_df.agg(F.max("pipeline_run_id")).first()
    latest_load_df = full_loads_df.filter(col("pipeline_run_id") == lit(latest_run_id))
    snapshot_df = latest_load_df.selectExpr("customer_id", f"{_ATTRIBUTES} AS loaded")
    history_df = tables.read(CUSTOMERS.history_table).selectExpr(
        "customer_id", f"{_ATTRIBUTES} AS stored"
    )
    change_conditions = {
        name: f"loaded.{name} IS DISTINCT FROM stored.{name}"
        for name in CUSTOMER.attributes
    }
    return (
        snapshot_df.join(history_df, "customer_id", "full")
        .filter("loaded IS DISTINCT FROM stored")
        .selectExpr(
            "customer_id",
            "CASE WHEN stored IS NULL THEN 'NEW' WHEN loaded IS NULL THEN 'GONE' ELSE 'CHANGED' END AS change_type",
            f"IF(change_type = 'CHANGED', {labels_where(change_conditions, '|')}, NULL) AS changed_columns",
        )
    )


def identity_clusters(tables: Tables) -> DataFrame:
    """Assign each customer ID to a cluster of IDs linked, directly or transitively, by shared email addresses.

    Each ID gets an edge only to the minimum ID that used the same address. This yields the same connected components
    as linking every pair, and a placeholder address shared by millions of IDs adds only one edge per ID.
    """
    customers_df = union_all(
        tables.read(name).select("customer_id", "email")
        for name in (CUSTOMERS.history_table, CUSTOMERS.raw_table)
    ).filter(is_not_blank("customer_id"))
    emails_df = (
        customers_df.filter(is_email("email"))
        .selectExpr("customer_id", f"{lower_trimmed('email')} AS address")
        .distinct()
    )
    min_ids_df = emails_df.groupBy("address").agg(
        *alias_columns(first_user="min(customer_id)")
    )
    components_df = connected_components(
        lookup_join(emails_df, min_ids_df, ["address"], "inner"),
        "customer_id",
        "first_user",
    )

    clusters_df = components_df.selectExpr(
        "node AS customer_id", "component AS cluster_id"
    )
    cluster_sizes_df = clusters_df.groupBy("cluster_id").agg(
        *alias_columns(cluster_size="count(*)")
    )
    return (
        customers_df.select("customer_id")
        .distinct()
        .join(
            lookup_join(clusters_df, cluster_sizes_df, ["cluster_id"], "inner"),
            "customer_id",
            "left",
        )
        .selectExpr(
            "customer_id",
            "coalesce(cluster_id, customer_id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )
