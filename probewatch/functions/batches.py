"""Executor-side statistics on Arrow batches that Spark has sorted by group key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def is_group_start(batch: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask marking the first row of each group. The keys must not be null."""
    key_changed = [
        np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
    ]
    return np.concatenate([[True], np.any(key_changed, axis=0)])


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rechunk sorted batches so that no group is split across chunks."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = np.flatnonzero(is_group_start(batch, keys))[-1]
        if last_group_start:
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def range_moments(
    values: np.ndarray, start: np.ndarray, count: np.ndarray
) -> dict[str, pa.Array]:
    """Compute ``mean``, ``stddev``, ``low`` and ``high`` for each ``values[start:start + count]``.

    Each range is merged from power-of-two blocks, one per set bit of its length. Unlike prefix-sum
    differences, this loses no precision to values outside the range and gives constant values a
    standard deviation of exactly 0.
    """
    mean, m2 = np.zeros((2, len(start)))
    low = np.full(len(start), np.inf)
    high = np.full(len(start), -np.inf)
    # Statistics for the block of ``width`` values at each index. M2 is the sum of squared deviations.
    width = 1
    block_mean = values
    block_m2 = np.zeros(len(values))
    block_min = values
    block_max = values
    with np.errstate(over="ignore", invalid="ignore"):
        while width <= count.max():
            range_idx = np.flatnonzero(count & width)
            merged_count = count[range_idx] & (width - 1)
            block_start, weight = start[range_idx] + merged_count, width / (
                merged_count + width
            )
            delta = block_mean[block_start] - mean[range_idx]
            mean[range_idx] += delta * weight
            m2[range_idx] += (
                block_m2[block_start] + merged_count * weight * delta * delta
            )
            low[range_idx] = np.minimum(low[range_idx], block_min[block_start])
            high[range_idx] = np.maximum(high[range_idx], block_max[block_start])

            delta = block_mean[width:] - block_mean[:-width]
            block_mean = block_mean[:-width] + delta / 2
            block_m2 = block_m2[:-width] + block_m2[width:] + width / 2 * delta * delta
            block_min = np.minimum(block_min[:-width], block_min[width:])
            block_max = np.maximum(block_max[:-width], block_max[width:])
            width *= 2
        stddev = np.sqrt(m2 / np.maximum(count - 1, 1))
    return {
        "mean": pa.array(mean, mask=count < 1),
        "stddev": pa.array(stddev, mask=count < 2),
        "low": pa.array(low, mask=count < 1),
        "high": pa.array(high, mask=count < 1),
    }


def group_medians(values: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Return the exact group median for each value. ``is_first`` marks the start of each group."""
    group_ids = np.cumsum(is_first) - 1
    starts = np.flatnonzero(is_first)
    sizes = np.diff(starts, append=len(values))
    sorted_values = values[np.lexsort((values, group_ids))]
    lower = sorted_values[starts + (sizes - 1) // 2]
    upper = sorted_values[starts + sizes // 2]
    return np.where(lower == upper, lower, lower / 2 + upper / 2)[group_ids]
