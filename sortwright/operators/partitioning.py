"""Co-locating records that agree on chosen fields.

``partition_by_fields`` hash-partitions on the resolved key leaves, nested
fields and projections of array elements included; ``partition_by_schema`` takes
the fields a record schema orders. ``place_by_shard`` puts each row in the
partition its own shard column names, for reproducible shard functions such as
the record hash. ``spread_report`` tells, per key, how many rows it has and how
many partitions hold them; partial aggregation keeps its shuffle to one row per
key per task, and it reuses the placement's partitioning, so it adds no
exchange unless it is told to spread the keys over more tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortwright.keys import KeySpec, resolve
from sortwright.schema import AvroType

SHARD = "shard"
PLACED_IN = "_placed_in"


def partition_by_fields(df: DataFrame, record: AvroType, spec, num_partitions: int) -> DataFrame:
    """Hash-partition rows on the key leaves of ``spec``; directions play no part."""
    exprs = [leaf.expr for leaf in resolve(spec, record, "partition")]
    if not exprs:
        return df.repartition(num_partitions, F.lit(1))
    return df.repartition(num_partitions, *exprs)


def partition_by_schema(df: DataFrame, record: AvroType, num_partitions: int) -> DataFrame:
    """Partition on every field the record schema does not mark ``ignore``."""
    return partition_by_fields(df, record, KeySpec.schema_order(), num_partitions)


def place_by_shard(df: DataFrame, shard: Column, num_partitions: int) -> DataFrame:
    """Add ``shard`` and put every row in partition number ``shard`` exactly."""
    return df.withColumn(SHARD, shard.cast("int")).repartitionById(num_partitions, F.col(SHARD))


def spread_report(placed: DataFrame, keys: Sequence[Column | str], tasks: int | None = None) -> DataFrame:
    """Per distinct key: ``n_rows`` and ``n_shards``, the partitions holding it.

    Few partitions may hold more keys than a task can count in memory. With
    ``tasks``, each row's partition is noted and the keys are counted by that
    many tasks.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    tagged = placed.withColumn(PLACED_IN, F.spark_partition_id())
    if tasks:
        tagged = tagged.select(*key_cols, PLACED_IN)
        key_cols = [F.col(c) for c in tagged.columns if c != PLACED_IN]
        tagged = tagged.repartition(tasks, *key_cols)
    per_part = tagged.groupBy(*key_cols, PLACED_IN).agg(F.count(F.lit(1)).alias("_n"))
    names = [c for c in per_part.columns if c not in (PLACED_IN, "_n")]
    return per_part.groupBy(*names).agg(
        F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_shards")
    )
