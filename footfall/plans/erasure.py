"""Apply visitor erasure requests to the stored marts."""

from pyspark.sql import DataFrame

from footfall.functions.nulls import all_not_null
from footfall.marts.catalog import DAILY_METRICS, EVENT_MARTS, MartStore
from footfall.operators.calendar import collect_distinct_dates
from footfall.operators.joins import lookup_side
from footfall.plans.refresh import republish, daily_metrics_from_marts
from footfall.sources.tables import DatePartitionedTable
from footfall.threads import map_concurrently

VISITOR_COLUMN = "user_pseudo_id"


def erase(marts: MartStore, requests_df: DataFrame) -> None:
    """Delete the requesting visitors' rows from the marts and their quarantine tables.

    IDs must match exactly. Daily metrics and reports are then recomputed for all dates, so retrying
    an interrupted erasure also corrects them. The export is not modified: erase the visitors there
    too, or the next run that reads those dates will re-ingest their rows.
    """
    marts.require_built(EVENT_MARTS)
    visitors_df = lookup_side(
        requests_df.filter(all_not_null(VISITOR_COLUMN))
        .select(VISITOR_COLUMN)
        .distinct()
    )
    tables = [marts.table(mart) for mart in EVENT_MARTS]
    tables += [table for table in map(marts.quarantine, EVENT_MARTS) if table.exists()]
    map_concurrently(marts.spark, lambda table: _erase_from(table, visitors_df), tables)
    marts.table(DAILY_METRICS).replace(daily_metrics_from_marts(marts))
    republish(marts)


def _erase_from(table: DatePartitionedTable, visitors_df: DataFrame) -> None:
    table.publish()
    affected_dates = collect_distinct_dates(
        table.read().join(visitors_df, VISITOR_COLUMN, "left_semi")
    )
    if affected_dates:
        table.replace_dates(
            table.read(affected_dates).join(visitors_df, VISITOR_COLUMN, "left_anti"),
            affected_dates,
        )
