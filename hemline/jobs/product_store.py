"""Versioned product table, updated incrementally from loads of weekly rows.

Each load atomically publishes a new version along with the names of all applied loads. An interrupted
load therefore changes nothing, and retries are idempotent. Only the latest version is read, so older
versions can be safely expired.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from hemline.operators.lookup import Lookup
from hemline.operators.rollup import (
    finalize_rollup,
    merge_rollups,
    build_partial_rollup,
)
from hemline.sources.folders import (
    get_latest_version_path,
    atomic_publish,
    read_json,
    get_version_path_after,
    write_json,
)
from hemline.sources.tables import nullify_non_finite

log = logging.getLogger(__name__)


def _merge_rows(existing_df: DataFrame, load_df: DataFrame) -> DataFrame:
    """Merge ``load_df`` into the existing rollup. Small loads avoid shuffling unaffected products."""
    affected_lookup = Lookup.of(load_df.select("id").distinct(), "id")
    if not affected_lookup.is_small:
        return merge_rollups(existing_df, build_partial_rollup(load_df))
    affected_ids = broadcast(affected_lookup.table)
    updated_df = merge_rollups(
        existing_df.join(affected_ids, "id", "left_semi"), build_partial_rollup(load_df)
    )
    return existing_df.join(affected_ids, "id", "left_anti").unionByName(updated_df)


def apply_load(load_df: DataFrame, load_name: str, table_dir: str) -> bool:
    """Merge weekly rows into the table and return True, or return False if ``load_name`` was already applied.

    Loads may arrive in any order, but ``row_id`` must be unique across them.
    """
    spark = load_df.sparkSession
    latest_path = get_latest_version_path(spark, table_dir)
    applied_loads = (
        read_json(spark, f"{latest_path}/_loads.json")["loads"] if latest_path else []
    )
    if load_name in applied_loads:
        log.info("Load %s is already in %s", load_name, latest_path)
        return False
    rollup_df = (
        _merge_rows(spark.read.parquet(latest_path), load_df)
        if latest_path
        else build_partial_rollup(load_df)
    )
    # Increment the version that was read, so that a concurrent load fails instead of causing a lost update.
    with atomic_publish(
        spark, get_version_path_after(table_dir, latest_path)
    ) as staging:
        rollup_df.write.parquet(staging)
        write_json(
            spark, f"{staging}/_loads.json", {"loads": [*applied_loads, load_name]}
        )
    return True


def update_product_table(
    spark: SparkSession, load_path: str, load_name: str, table_dir: str
) -> bool:
    """Idempotently merge a Parquet table of new weekly rows into the stored product table."""
    return apply_load(
        nullify_non_finite(spark.read.parquet(load_path)), load_name, table_dir
    )


def read_product_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the latest complete version of the product table."""
    latest_path = get_latest_version_path(spark, table_dir)
    if latest_path is None:
        raise FileNotFoundError(f"No load has been applied to {table_dir}")
    return finalize_rollup(spark.read.parquet(latest_path))
