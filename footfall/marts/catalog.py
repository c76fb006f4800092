"""Table definitions for the five marts: schemas, keys and storage layout."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from footfall.functions.aggregates import sum_or_zero
from footfall.marts import purchases, sessions
from footfall.sources.tables import DatePartitionedTable, MissingTableError
from footfall.threads import map_concurrently


@dataclass(frozen=True, kw_only=True)
class Mart:
    """The definition of a mart table.

    `key` always includes event_date, so a merge only reads and rewrites the date partitions in its
    source. `key_repeats` marks marts that allow duplicate keys. `control_columns` are summed into
    a control total used to reconcile two copies of the mart.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    control_columns: tuple[str, ...]
    key_repeats: bool = False
    cluster_by: tuple[str, ...] = ()


@dataclass(frozen=True, kw_only=True)
class EventMart(Mart):
    """A mart built from events. `extract` is the expensive step and can be shared by two marts."""

    extract: Callable[[DataFrame, bool], DataFrame]
    project: Callable[[DataFrame], DataFrame]

    def build(self, staged: DataFrame, strict: bool = False) -> DataFrame:
        """Build the mart's rows from staged events."""
        return self.project(self.extract(staged, strict))


SESSIONS = EventMart(
    name="sessions",
    columns="""
        event_date DATE, user_pseudo_id STRING, ga_session_id BIGINT, ga_session_number BIGINT,
        unique_event_types BIGINT, total_events BIGINT, max_engagement_time_msec BIGINT,
        is_engaged INT, country STRING, device_category STRING, traffic_source STRING,
        traffic_medium STRING, session_start_ts TIMESTAMP_LTZ, is_bounced BOOLEAN,
        has_purchase BOOLEAN""",
    key=sessions.SESSION_KEY,
    control_columns=("total_events",),
    cluster_by=("device_category",),
    extract=sessions.session_rollup,
    project=sessions.session_rows,
)

TRANSACTIONS = EventMart(
    name="transactions",
    columns="""
        event_date DATE, transaction_id STRING, user_pseudo_id STRING, ga_session_id BIGINT,
        revenue_usd DOUBLE, total_item_quantity BIGINT, country STRING, device_category STRING,
        traffic_source STRING, traffic_medium STRING""",
    key=("event_date", "transaction_id"),
    key_repeats=True,
    control_columns=("revenue_usd",),
    extract=purchases.purchase_events,
    project=purchases.transaction_rows,
)

PURCHASED_ITEMS = EventMart(
    name="purchased_items",
    columns="""
        event_date DATE, transaction_id STRING, user_pseudo_id STRING, ga_session_id BIGINT,
        item_id STRING, item_name STRING, item_category STRING, item_brand STRING,
        price_in_usd DOUBLE, quantity BIGINT, item_revenue_in_usd DOUBLE""",
    key=("event_date", "transaction_id", "item_id"),
    key_repeats=True,
    control_columns=("quantity",),
    cluster_by=("item_name",),
    extract=purchases.purchase_events,
    project=purchases.item_rows,
)

FUNNEL = EventMart(
    name="funnel",
    columns="event_date DATE, user_pseudo_id STRING, ga_session_id BIGINT, "
    + ", ".join(f"{step} BOOLEAN" for step in sessions.STEP_COLUMNS),
    key=sessions.SESSION_KEY,
    control_columns=sessions.STEP_COLUMNS,
    extract=sessions.session_rollup,
    project=sessions.funnel_rows,
)

DAILY_METRICS = Mart(
    name="daily_metrics",
    columns="""
        event_date DATE, total_sessions BIGINT, bounced_sessions BIGINT,
        converting_sessions BIGINT, bounce_rate DOUBLE, total_purchases BIGINT,
        total_revenue_usd DOUBLE, total_items_purchased BIGINT, conversion_rate DOUBLE,
        avg_order_value DOUBLE""",
    key=("event_date",),
    control_columns=("total_revenue_usd",),
)

EVENT_MARTS = (SESSIONS, TRANSACTIONS, PURCHASED_ITEMS, FUNNEL)
MARTS = (*EVENT_MARTS, DAILY_METRICS)


@dataclass(frozen=True)
class MartStore:
    """The root directory of the marts (one subdirectory each) and artifacts published with them."""

    spark: SparkSession
    root: str

    def table(self, mart: Mart) -> DatePartitionedTable:
        """Return the mart's date-partitioned table."""
        return DatePartitionedTable(
            self.spark,
            f"{self.root}/{mart.name}",
            StructType.fromDDL(mart.columns),
            mart.cluster_by,
            few_rows=mart.key == ("event_date",),
        )

    def quarantine(self, mart: Mart) -> DatePartitionedTable:
        """Return the table of source rows rejected by merges into the mart, tagged by run id."""
        schema = StructType.fromDDL(f"{mart.columns}, run_id STRING")
        return DatePartitionedTable(
            self.spark, f"{self.root}/quarantine/{mart.name}", schema
        )

    def read(self, mart: Mart) -> DataFrame:
        """Read all stored rows of the mart."""
        return self.table(mart).read()

    def read_all(self, marts: Sequence[Mart] = MARTS) -> dict[Mart, DataFrame]:
        """Read several marts, listing their files concurrently."""
        return dict(
            zip(marts, map_concurrently(self.spark, self.read, marts, len(marts)))
        )

    def read_published(self, marts: Sequence[Mart] = MARTS) -> dict[Mart, DataFrame]:
        """Like `read_all`, but complete interrupted writes first, so each mart is a plain scan."""
        for mart in marts:
            self.table(mart).publish()
        return self.read_all(marts)

    def require_built(self, marts: Sequence[Mart] = MARTS) -> None:
        """Raise unless the marts exist, so a partial mart is never mistaken for a complete one."""
        missing = [mart.name for mart in marts if not self.table(mart).exists()]
        if missing:
            raise MissingTableError(
                f"Not built yet in {self.root}: {', '.join(missing)}"
            )

    def control_totals(self) -> DataFrame:
        """Compute the row count and control total per date for every stored mart."""
        return control_totals(self.read_all())


def control_totals(marts: Mapping[Mart, DataFrame]) -> DataFrame:
    """Compute the row count and control total per date for the given marts."""
    return reduce(
        DataFrame.unionByName,
        (_compute_control_totals(*entry) for entry in marts.items()),
    )


def _compute_control_totals(mart: Mart, df: DataFrame) -> DataFrame:
    total = sum(sum_or_zero(col(name).cast("double")) for name in mart.control_columns)
    per_date = df.groupBy(lit(mart.name).alias("mart"), "event_date")
    return per_date.agg(count("*").alias("row_count"), total.alias("control_total"))
