"""Identity resolution: link visitor cookies through shared user accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from footfall.functions.nulls import all_not_null
from footfall.operators.components import connected_components
from footfall.operators.joins import with_group_aggregates
from footfall.sources.scratch import materialize

VISITOR = "user_pseudo_id"


def resolve_identities(raw_events: DataFrame) -> DataFrame:
    """Group visitors into connected components linked by shared accounts.

    The group id is the component's smallest visitor id. Each account is represented by its smallest
    visitor id (its anchor), so an account used from a single browser adds no edges to the graph.
    """
    visitor_accounts = materialize(
        raw_events.filter(all_not_null(VISITOR)).select(VISITOR, "user_id").distinct()
    )
    logins = visitor_accounts.filter(all_not_null("user_id"))
    edges = materialize(
        with_group_aggregates(logins, ["user_id"], VISITOR, anchor=F.min(VISITOR))
    )
    components = connected_components(edges, VISITOR, "anchor").withColumnRenamed(
        "node", VISITOR
    )

    members = (
        edges.groupBy(VISITOR)
        .agg(count_if(col(VISITOR) == col("anchor")).alias("accounts"))
        .join(components, VISITOR, "left")
        .withColumn("group_id", coalesce("root", VISITOR))
    )
    members_with_counts = with_group_aggregates(
        materialize(members),
        ["group_id"],
        VISITOR,
        group_visitors=count("*"),
        group_accounts=F.sum("accounts"),
    )
    visitors = visitor_accounts.select(VISITOR).distinct()
    return visitors.join(members_with_counts, VISITOR, "left").select(
        VISITOR,
        coalesce("group_id", VISITOR).alias("group_id"),
        coalesce("group_visitors", lit(1)).alias("group_visitors"),
        coalesce("group_accounts", lit(0)).alias("group_accounts"),
    )
