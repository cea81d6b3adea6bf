"""DataFrame operators shared by the analyses."""

from blotter.operators.aggregates import (
    count_by,
    mean_by,
    sum_count_by,
    total_of,
    with_share,
    with_share_within,
)
from blotter.operators.ranking import (
    by_measure,
    sort_by_key,
    sort_by_measure,
    top_k,
    top_k_per_group,
    with_position,
)
from blotter.operators.versions import drop_copies, first_per_key, latest_per_key, newest_first, nulls_last

__all__ = [
    "count_by", "mean_by", "sum_count_by", "total_of", "with_share", "with_share_within",
    "by_measure", "sort_by_key", "sort_by_measure", "top_k", "top_k_per_group", "with_position",
    "drop_copies", "first_per_key", "latest_per_key", "newest_first", "nulls_last",
]
