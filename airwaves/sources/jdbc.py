"""Bulk export of staging to a relational database table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, functions as F

from airwaves.schemas import TEXT_COLUMNS


def export_staging_jdbc(
    staging: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    partitions: int | None = None,
) -> int:
    """Replace the rows of ``table`` with staging's seven text columns; returns rows written.

    The table is truncated (kept, with its grants and indexes) and filled in
    parallel, one connection per partition. Connection settings come from the
    caller. JDBC commits per partition, so a failure part-way leaves a partly
    filled table; re-running the export replaces it again.
    """
    out = staging.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in TEXT_COLUMNS])
    if partitions:
        out = out.repartition(partitions)
    obs = Observation("jdbc_export")
    (
        out.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("truncate", "true")
        .jdbc(url, table, properties=properties)
    )
    return int(obs.get["rows"])
