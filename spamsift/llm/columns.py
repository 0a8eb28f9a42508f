"""Append columns computed from a text column, block by block."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spamsift.llm.words import blocks

#: Bytes of text handed to an operator at once.
SMALL = 500_000
#: Rows handed over at once, however short their texts.
ROWS = 500


def append_columns(docs: DataFrame, text: str, keep: Sequence[str] | None, fields: str,
                   make: Callable[[pa.Array], list]) -> DataFrame:
    """`docs` (or only the columns in `keep`) with the columns of the DDL string `fields`.

    `make` gets the texts of a block of rows and returns one array per new
    column.  A new column replaces an existing one of the same name.
    """
    new = StructType.fromDDL(fields)
    taken = {name.lower() for name in new.names}
    kept = [f for f in docs.schema.fields if f.name.lower() not in taken and (keep is None or f.name in keep)]
    schema = StructType([*kept, *new.fields])
    own = next((i for i, f in enumerate(kept) if f.name == text), None)
    columns = [F.col(f"`{f.name}`") for f in kept]
    source = docs.select(*columns, *([] if own is not None else [F.col(f"`{text}`").alias("_text")]))
    at, width = len(kept) if own is None else own, len(kept)

    def run(batches):
        for batch in batches:
            name = batch.schema.names[at]
            for block in blocks([batch], name, SMALL, ROWS):
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in make(block.column(at))]
                yield pa.RecordBatch.from_arrays([*block.columns[:width], *made], names=schema.names)

    return source.mapInArrow(run, schema)
