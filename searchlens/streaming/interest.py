"""Incrementally update bronze, silver and gold as files arrive.

Every run refetches past months, so a row with an old date is a revision, not late data. A watermark would drop it.
These jobs therefore use no streaming state and rely on their output tables instead.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.dates import run_time
from searchlens.operators.frames import with_audit_timestamp
from searchlens.operators.growth import build_gold
from searchlens.operators.joins import join_null_safe
from searchlens.plans.layers import GOLD_PARTITION_SPEC, upsert_silver
from searchlens.plans.merging import replace_rows
from searchlens.schemas import SERIES_KEY
from searchlens.sources.batches import batches_to_bronze
from searchlens.sources.tables import Table
from searchlens.streaming.runner import run_foreach_batch


def append_new_requests(batches: DataFrame, bronze: Table) -> None:
    """Deduplicate requests by ``request_id`` and append those not already in bronze.

    A request's rows go to a single file, so it is written atomically. The lookup is limited to the incoming
    id range, which lets Parquet statistics skip files from other runs.
    """
    spark = batches.sparkSession
    requests = batches.dropDuplicates(["request_id"])
    if bronze.exists(spark):
        min_id, max_id = map(
            F.lit, batches.agg(F.min("request_id"), F.max("request_id")).first()
        )
        existing_ids = (
            bronze.read(spark, "request_id bigint")
            .filter(F.col("request_id").between(min_id, max_id))
            .distinct()
        )
        requests = requests.join(existing_ids, "request_id", "left_anti")
    bronze.append(batches_to_bronze(requests))


def follow_batches(batches: DataFrame, bronze: Table, checkpoint: str) -> None:
    """Stream wide-format responses into bronze, ingesting each request once despite redeliveries and restarts."""
    run_foreach_batch(
        batches, checkpoint, lambda batch_df, _: append_new_requests(batch_df, bronze)
    )


def apply_revisions(
    bronze_df: DataFrame, silver: Table, gold: Table, run_at: datetime | None = None
) -> None:
    """Upsert bronze rows into silver, where only a newer revision replaces a row, and refresh gold.

    Only the incoming series are recomputed, and only year partitions with changes are rewritten. Unchanged rows
    keep their audit timestamp, and reapplying the same rows is a no-op.
    """
    spark = bronze_df.sparkSession
    run_at = run_time(run_at)
    incoming_df = upsert_silver(bronze_df, silver, run_at)
    if not gold.exists(spark):
        gold.replace(
            with_audit_timestamp(build_gold(silver.read(spark)), "updated_at", run_at),
            GOLD_PARTITION_SPEC,
            shuffle=False,
        )
        return

    # Recompute every incoming series: after a failure between the silver and gold writes, a retry changes no silver rows.
    affected_keys = incoming_df.select(*SERIES_KEY).distinct()
    in_keyword_range = F.col("keyword").between(
        *map(F.lit, incoming_df.agg(F.min("keyword"), F.max("keyword")).first())
    )
    silver_df, gold_df = (
        join_null_safe(
            table.read(spark).filter(in_keyword_range),
            affected_keys,
            SERIES_KEY,
            "left_semi",
        )
        for table in (silver, gold)
    )
    replace_rows(
        gold,
        gold_df,
        with_audit_timestamp(build_gold(silver_df), "updated_at", run_at),
        GOLD_PARTITION_SPEC,
        audit=["updated_at"],
    )


def follow_bronze(
    bronze_df: DataFrame, silver: Table, gold: Table, checkpoint: str
) -> None:
    """Update silver and gold from a stream of bronze rows. The result is independent of batching and arrival order."""
    run_foreach_batch(
        bronze_df,
        checkpoint,
        lambda batch_df, _: apply_revisions(batch_df, silver, gold),
    )
