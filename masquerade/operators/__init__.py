"""Table-level operators: layout, publishing, batched hooks, joins, comparison, metadata."""

from masquerade.operators.batches import BatchContractError, transform_batches
from masquerade.operators.compare import diff, duplicate_groups, row_fingerprint, row_json, tables_equal
from masquerade.operators.distribute import distribute, distribute_spreading_hot_keys, with_partition_index
from masquerade.operators.joins import hot_keys, skew_join
from masquerade.operators.metadata import attach_column_tags, column_tags, describe_columns
from masquerade.operators.publish import OutputStats, ViewExistsError, output_stats, publish, stats_frame

__all__ = [
    "BatchContractError",
    "OutputStats",
    "ViewExistsError",
    "attach_column_tags",
    "column_tags",
    "describe_columns",
    "diff",
    "distribute",
    "distribute_spreading_hot_keys",
    "duplicate_groups",
    "hot_keys",
    "output_stats",
    "publish",
    "row_fingerprint",
    "row_json",
    "skew_join",
    "stats_frame",
    "tables_equal",
    "transform_batches",
    "with_partition_index",
]
