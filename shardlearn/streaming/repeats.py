"""Streaming deduplication."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Streaming deduplication has no map-side step, so every duplicate of a hot key would be shuffled
    to a single task. To limit that skew, each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                ~batch.select(list(keys)).to_pandas().duplicated().to_numpy()
            )

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))
