"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geoharbor.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, write it as Parquet below the shared checkpoint folder and read
    it back. A lost executor then costs only its own tasks, and the plan starts anew."""
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_parts(df: DataFrame, per_part: int = 2) -> int:
    """How many groups to deal work into: in proportion to the input's own partitions."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), per_part * df.rdd.getNumPartitions())
