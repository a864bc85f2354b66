"""Running Python steps inside Spark tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable

from pyspark.sql import DataFrame

from safra.session import run_folder
from safra.shipping import ship_by_value


def map_batches(rows: DataFrame, step: Callable, schema: str) -> DataFrame:
    """`mapInArrow` for a step of this package, which executors need not have installed."""
    ship_by_value()
    return rows.mapInArrow(step, schema)


def kept(name: str, make: Callable):
    """The object that this worker process keeps under `name` from task to task, made on first use."""
    store = sys.modules.setdefault("safra_kept_objects", types.ModuleType("safra_kept_objects")).__dict__
    if name not in store:
        store[name] = make()
    return store[name]


def stored(table: DataFrame) -> DataFrame:
    """`table`, written to a new folder under the session's checkpoint folder and read from there.

    Compressed and by column, it takes less room than a checkpoint.
    """
    folder = run_folder(table.sparkSession, "table")
    table.write.option("compression", "zstd").parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
