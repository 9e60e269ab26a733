"""Deduplication for streams skewed by heavily duplicated rows."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Drop identical rows within each Arrow batch, then apply ``dropDuplicates``.

    Spark does no map-side deduplication for streams, so every copy of a row would otherwise be shuffled to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates([*(keys or stream.columns)])
