"""Incrementally maintain the exposure halves index from each batch's changed panel rows.

The index is stored as partial means per month and sector hash bucket. Each batch recomputes only
the partial means affected by its rows, plus all months of any bucket whose base month changed.
Means are recomputed from the stored panel rather than adjusted by deltas, so floating-point error
does not accumulate and batch retries are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, pmod, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from shiftgauge.functions.dates import month_label
from shiftgauge.operators.panels import cohort_means, merge_cohort_index
from shiftgauge.plans.cohorts import rebased_months
from shiftgauge.run import Run
from shiftgauge.session import checkpoint
from shiftgauge.sources.versioned import VersionedTable
from shiftgauge.streaming.sinks import batch_label, upsert

NUM_BUCKETS = 1024


def maintain_halves_index(
    run: Run, monthly_df: DataFrame, halves_df: DataFrame, index_table: VersionedTable
) -> DataStreamWriter:
    """Return a writer that refreshes `index_table` after each micro-batch of the monthly panel."""
    panel, means = (
        VersionedTable(run.spark, run.path(f"halves/{n}")) for n in ("cells", "means")
    )
    bucket_expr = pmod(xxhash64("sector_name"), NUM_BUCKETS)
    month = month_label("month_start")
    base_month = f"{run.settings.event_month:%Y-%m}"

    def compute_partial_means(df: DataFrame) -> DataFrame:
        rebased_df = rebased_months(df, run.settings).join(halves_df, "sector_name")
        return cohort_means(
            rebased_df.withColumn("bucket", bucket_expr), ["half", "bucket"], "weight"
        )

    def build_index() -> DataFrame:
        return merge_cohort_index(means.read(), "half").withColumnRenamed(
            "n_based", "n_sectors"
        )

    panel.create(monthly_df.schema)
    means.create(compute_partial_means(panel.read()).schema)
    index_table.create(build_index().schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpoint(batch_df)
        label = batch_label(batch_id)
        upsert(panel, updates_df, ["sector_name", "month_start"], month, batch_id)
        change_exprs = month, bucket_expr, when(month == base_month, bucket_expr)
        months, buckets, rebased_buckets = updates_df.agg(
            *map(collect_set, change_exprs)
        ).first()
        bucket = col("bucket")
        is_stale = bucket.isin(rebased_buckets) | (
            month.isin(months) & bucket.isin(buckets)
        )
        panel_df = panel.read(None if rebased_buckets else [*months, base_month])
        panel_df = panel_df.withColumn("bucket", bucket_expr)
        new_means_df = compute_partial_means(
            panel_df.filter(is_stale | ((month == base_month) & bucket.isin(buckets)))
        )
        means.replace(
            means.read().filter(~is_stale).unionByName(new_means_df.filter(is_stale)),
            label,
        )
        index_table.replace(build_index(), label)

    return monthly_df.writeStream.outputMode("update").foreachBatch(process_batch)
