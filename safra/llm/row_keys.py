"""A key for every row of a table, so that rows can be dropped one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safra.session import run_folder


def keyed_rows(table: DataFrame) -> DataFrame:
    """Each row as a struct `document` with a distinct number `row`.

    They are stored in a new folder under the session's checkpoint folder, so a row has the same number whenever it is read.
    """
    folder = run_folder(table.sparkSession, "rows")
    keyed = table.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"))
    keyed.write.option("compression", "zstd").parquet(folder)
    return table.sparkSession.read.schema(keyed.schema).parquet(folder)
