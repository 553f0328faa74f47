"""Per-tile NumPy kernels for :func:`tapeline.operators.pairs.summarise_pairs_by_day`.

A tile holds one day of data for two groups of symbols. Each group is pivoted into a symbol-by-minute
matrix, with NaN for missing values.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes two pair-by-minute matrices and a mask of their common minutes; returns named statistics per pair.
SummaryKernel = Callable[[np.ndarray, np.ndarray, np.ndarray], dict[str, np.ndarray]]


def spread_summary(
    a: np.ndarray, b: np.ndarray, common: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the mean, minimum, maximum and latest spread of each pair."""
    spreads = a - b
    last_common_idx = common.shape[1] - 1 - common[:, ::-1].argmax(axis=1)
    return {
        "avg_spread": spreads.mean(axis=1, where=common),
        "min_spread": np.fmin.reduce(spreads, axis=1),
        "max_spread": np.fmax.reduce(spreads, axis=1),
        "last_spread": spreads[np.arange(len(spreads)), last_common_idx],
    }


def moment_summary(
    a: np.ndarray, b: np.ndarray, common: np.ndarray
) -> dict[str, np.ndarray]:
    """Return means, centred sums of squares and cross-products, and the min and max to detect constant series exactly."""
    stats, deviations = {}, []
    for side, values in (("a", a), ("b", b)):
        stats[f"mean_{side}"] = np.mean(values, axis=1, where=common)
        deviations.append(values - stats[f"mean_{side}"][:, None])
        stats[f"products_{side}{side}"] = np.sum(
            deviations[-1] ** 2, axis=1, where=common
        )
        stats[f"min_{side}"] = np.min(values, axis=1, where=common, initial=np.inf)
        stats[f"max_{side}"] = np.max(values, axis=1, where=common, initial=-np.inf)
    return stats | {
        "products_ab": np.sum(deviations[0] * deviations[1], axis=1, where=common)
    }


def summarise_tile(
    tile: pa.Table, kernel: SummaryKernel, schema: pa.Schema
) -> pa.Table:
    """Return one row per symbol pair in the tile with at least one common minute, where ``symbol_a < symbol_b``."""
    symbols = pc.unique(tile["symbol"]).sort()
    row_indices = pc.index_in(tile["symbol"], symbols).to_numpy()
    minutes, column_indices = np.unique(tile["minute"].to_numpy(), return_inverse=True)
    values = np.full((len(symbols), len(minutes)), np.nan)
    values[row_indices, column_indices] = tile["value"].to_numpy()
    group_ids = np.empty(len(symbols), dtype=np.int64)
    group_ids[row_indices] = tile["own_group"].to_numpy()
    is_single_group = tile["low_group"][0] == tile["high_group"][0]

    tables = [schema.empty_table()]
    for index_a in range(len(symbols)):
        has_value = ~np.isnan(values[index_a])
        candidates = np.arange(index_a + 1, len(symbols))
        indices_b = (
            candidates
            if is_single_group
            else candidates[group_ids[candidates] != group_ids[index_a]]
        )
        values_b = values[indices_b][:, has_value]
        has_overlap = ~np.isnan(values_b).all(axis=1)
        indices_b = indices_b[has_overlap]
        values_b = values_b[has_overlap]
        if len(indices_b):
            common = ~np.isnan(values_b)
            pair_columns = {
                "symbol_a": pa.repeat(symbols[index_a], len(indices_b)),
                "symbol_b": symbols.take(indices_b),
                "trade_date": pa.repeat(tile["trade_date"][0], len(indices_b)),
                "minute_count": common.sum(axis=1),
            }
            values_a = np.broadcast_to(values[index_a, has_value], values_b.shape)
            tables.append(
                pa.table(
                    pair_columns | kernel(values_a, values_b, common), schema=schema
                )
            )
    return pa.concat_tables(tables).combine_chunks()
