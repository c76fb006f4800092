"""Named queries that build one mart from a data directory's export and return the stored table.

Each overwrites the mart in `target`, or writes it to scratch storage if no target is given.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.marts import catalog, purchases, sessions
from footfall.marts.daily import daily_metrics
from footfall.marts.staging import STAGING_VIEW, flatten_events, read_staged
from footfall.sources.inputs import read_input
from footfall.sources.scratch import new_scratch_dir
from footfall.threads import map_concurrently


def stage_events(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Flatten the export and register it as the temp view `staged_events`. No data is written."""
    staged = flatten_events(read_input(spark, data_dir, "event_export"), strict)
    staged.createOrReplaceTempView(STAGING_VIEW)
    return spark.table(STAGING_VIEW)


def build_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the sessions mart: one row per date, visitor and session."""
    df = sessions.sessions(read_staged(spark, data_dir), strict)
    return _overwrite_mart(catalog.SESSIONS, df, target)


def build_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the transactions mart: the purchase events with an order id and revenue."""
    df = purchases.transactions(read_staged(spark, data_dir))
    return _overwrite_mart(catalog.TRANSACTIONS, df, target)


def build_purchased_items(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the purchased-items mart: one row per line item of each purchase."""
    df = purchases.purchased_items(read_staged(spark, data_dir))
    return _overwrite_mart(catalog.PURCHASED_ITEMS, df, target)


def build_funnel(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the funnel mart: the funnel steps that each session reached."""
    return _overwrite_mart(
        catalog.FUNNEL, sessions.funnel(read_staged(spark, data_dir)), target
    )


def build_daily_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the sessions and transactions marts, then the daily metrics from the stored tables."""
    target = target or new_scratch_dir(spark)
    builders = (build_sessions, build_transactions)
    upstream_marts = map_concurrently(
        spark, lambda build: build(spark, data_dir, target), builders
    )
    return _overwrite_mart(
        catalog.DAILY_METRICS, daily_metrics(*upstream_marts), target
    )


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate purchase events by valid order id and report how much the duplicates add."""
    return purchases.orders(read_staged(spark, data_dir))


def _overwrite_mart(mart: catalog.Mart, df: DataFrame, target: str | None) -> DataFrame:
    spark = df.sparkSession
    table = catalog.MartStore(spark, target or new_scratch_dir(spark)).table(mart)
    table.replace(df)
    return table.read()
