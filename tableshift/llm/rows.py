"""Keys that tell the rows of a table apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.operators.joins import materialize


def keyed_rows(docs: DataFrame, name: str) -> DataFrame:
    """Add column ``name``, a string that differs for every row and is the same each time the frame is read.

    A table read from files takes the file and the place in it. Any other frame is written first, since
    its rows may come in another order when a task runs again.
    """
    if docs._jdf.queryExecution().analyzed().getClass().getSimpleName() == "LogicalRelation":
        return docs.select("*", F.concat_ws(":", F.hex(F.xxhash64("_metadata.file_path")), "_metadata.row_index").alias(name))
    return materialize(docs.withColumn(name, F.monotonically_increasing_id().cast("string")), "keyed-rows")
