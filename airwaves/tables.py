"""Reading the input tables of a tables folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airwaves.session import ship_package


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``{tables_dir}/{name}.parquet``: station_list, fetched_pages, play_log,
    warehouse_artist, warehouse_song or warehouse_play."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
