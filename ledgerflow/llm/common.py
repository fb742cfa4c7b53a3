"""Helpers that the text operators share, next to the library's own for staging and components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.graph import components
from ledgerflow.sources.store import staged

__all__ = ["components", "map_batches", "staged", "utf8"]


def map_batches(df: DataFrame, fn: Callable[[dict[str, list]], dict[str, list]],
                schema: str) -> DataFrame:
    """Applies ``fn`` to the columns (as Python lists) of every Arrow batch of ``df``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(fn(batch.to_pydict()), schema=arrow_schema)

    return df.mapInArrow(run, schema)


def utf8(column: str = "text"):
    """The text's UTF-8 bytes; a null text counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")
