"""Apply ordered, proportional transfers of value between an owner's accounts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lastro.operators import kernels
from lastro.operators.ordered import SEGMENT, OrderedGroups

# Number of adjacent segments merged between compaction passes.
_FAN_IN = 4

_TRANSFER_COLUMNS = ("source", "target", "fraction", "deposit")
_COMPACTED_SCHEMA = (
    "_place BIGINT, source STRING, target STRING, fraction DOUBLE, deposit DOUBLE"
)
_CLOSING_SCHEMA = "pot STRING, value DOUBLE"


def compute_closing_values(transfers: OrderedGroups) -> DataFrame:
    """Return the closing `value` of each account (`pot`) per group after applying all transfers.

    A transfer moves `fraction` of the `source` account's balance to the `target` account and adds
    `deposit` to the target. Balances start at zero.

    Transfers are linear in the balances, so any sequence of them over k accounts can be compacted
    to about k * k equivalent transfers. The segments of an oversized group, numbered from 0, are
    compacted in parallel and merged in a tree reduction until one remains. Task input size
    therefore depends on the row limit and the number of accounts, not on the number of transfers.
    """
    unsplit_values = _reduce_in_order(
        transfers.whole_groups(), kernels.settle, _CLOSING_SCHEMA
    )
    if not transfers.is_split:
        return unsplit_values

    groups = transfers.cut_groups()
    (last_segment,) = groups.rows.agg(F.max(SEGMENT)).first()
    while last_segment:
        merge_columns = {"_part": col(SEGMENT), SEGMENT: floor(col(SEGMENT) / _FAN_IN)}
        compacted = _reduce_in_order(
            groups, kernels.shorten, _COMPACTED_SCHEMA
        ).withColumns(merge_columns)
        groups = OrderedGroups(
            compacted, transfers.keys, ["_part", "_place"], is_split=True
        )
        last_segment //= _FAN_IN
    merged_groups = OrderedGroups(groups.rows, groups.keys, groups.order)
    return unsplit_values.unionByName(
        _reduce_in_order(merged_groups, kernels.settle, _CLOSING_SCHEMA)
    )


def _reduce_in_order(
    groups: OrderedGroups, reducer: Callable, outputs: str
) -> DataFrame:
    key_width = len(groups.parts)
    sorted_df = groups.in_task_order().select(*groups.parts, *_TRANSFER_COLUMNS)
    schema = StructType(
        sorted_df.schema.fields[:key_width] + StructType.fromDDL(outputs).fields
    )
    reduce_partition = partial(
        kernels.map_runs,
        reducer=reducer,
        key_width=key_width,
        schema=to_arrow_schema(schema),
    )
    return sorted_df.mapInArrow(reduce_partition, schema)
