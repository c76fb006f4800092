"""Repartitioning for compute-heavy stages."""

from pyspark.sql import DataFrame


def repartition_for_compute(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would coalesce into too few tasks."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *partition_cols
    )
