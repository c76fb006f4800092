"""Create a pseudonymized copy of the export for analysts and test runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    lit,
    sha2,
    struct,
    transform,
    when,
)

from footfall.functions.events import PLACEHOLDER_ORDER_IDS, strip_query_and_fragment
from footfall.marts.staging import STAGED_PARAMETERS
from footfall.operators.joins import join_skewed
from footfall.sources.export import read_export
from footfall.sources.schema import EXPORT

MIN_CITY_VISITORS = 10
SUPPRESSED_CITY = "(other)"

# URL parameters whose query strings may contain PII, such as email addresses.
URL_PARAMETERS = ("page_location", "page_referrer")


def write_pseudonymized(
    spark: SparkSession,
    export_path: str,
    destination: str,
    secret: str,
    min_city_visitors: int = MIN_CITY_VISITORS,
) -> None:
    """Write the pseudonymized export to a new directory, without the secret or any raw IDs."""
    pseudonymize_events(
        read_export(spark, export_path), secret, min_city_visitors
    ).write.parquet(destination)


def pseudonymize_events(
    export: DataFrame, secret: str, min_city_visitors: int = MIN_CITY_VISITORS
) -> DataFrame:
    """Pseudonymize the export, preserving every row and the resulting daily metrics.

    Replaces visitor, account and order IDs with salted hashes, drops parameters unused by staging,
    strips query strings and fragments from URLs, and suppresses cities with few visitors.
    """
    if not secret:
        raise ValueError("Without a secret, anybody could work out an id's pseudonym")

    def hash_id(name: str) -> Column:
        hashed = sha2(concat(lit(secret), name), 256)
        return when(col(name).isin(*PLACEHOLDER_ORDER_IDS), col(name)).otherwise(hashed)

    events = export.withColumn("place", struct("geo.country", "geo.city"))
    city_counts = events.groupBy("place").agg(
        count_distinct("user_pseudo_id").alias("visitors")
    )
    common_cities = city_counts.filter(col("visitors") >= min_city_visitors)
    is_rare = col("geo.city").isNotNull() & col("visitors").isNull()
    hashed_order_id = hash_id("ecommerce.transaction_id")
    staged_params = F.filter(
        "event_params", lambda entry: entry["key"].isin(*STAGED_PARAMETERS)
    )
    replacements = {
        "user_pseudo_id": hash_id("user_pseudo_id"),
        "user_id": hash_id("user_id"),
        "ecommerce": col("ecommerce").withField("transaction_id", hashed_order_id),
        "event_params": transform(staged_params, _strip_query_string),
        "geo": when(
            is_rare, col("geo").withField("city", lit(SUPPRESSED_CITY))
        ).otherwise(col("geo")),
    }
    joined = join_skewed(
        events, common_cities, ["place"], "left", spread_by="event_timestamp"
    )
    return joined.withColumns(replacements).select(EXPORT.names)


def _strip_query_string(entry: Column) -> Column:
    stripped = entry.withField(
        "value.string_value", strip_query_and_fragment(entry["value"]["string_value"])
    )
    return when(entry["key"].isin(*URL_PARAMETERS), stripped).otherwise(entry)
