"""Custom stateful stream processing on NumPy records instead of rows.

Each task packs its rows into binary values by key before the shuffle, and may compact them in the
process. This removes most of the input to a hot key's task and avoids the per-key cost of
converting many columns to pandas.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from shardlearn.kernels.arrow import rebatch, run_starts, to_list_array, to_matrix

# Maximum bytes of records that a task packs at a time.
_MAX_CHUNK_BYTES = 8 << 20

# Spark transfers 10,000 values at a time to and from the stateful Python worker, regardless of their size,
# and copies each batch several times in transit. This value size limits a batch to 5 MB.
_VALUE_BYTES = 512

# Sentinel block ID under which the directory state is stored. No real block uses it.
_DIRECTORY_KEY = -(2**63)
_DIRECTORY_ENTRY_DTYPE = np.dtype([("block", "<i8"), ("batch", "<i8"), ("marked", "?")])

_NUMPY_TYPES = {
    "bigint": "<i8",
    "int": "<i4",
    "double": "<f8",
    "float": "<f4",
    "boolean": "?",
}

# Drops a key's records that cannot affect the result, regardless of what else arrives.
CompactFn = Callable[[np.ndarray], np.ndarray]

# Maps a key's state (initially empty) and new records to the updated state and the output columns.
# Returns None if nothing changed.
UpdateFn = Callable[[bytes, np.ndarray], tuple[bytes, dict[str, np.ndarray]] | None]


@dataclass(frozen=True)
class BlockDirectory:
    """Index of the last micro-batch in which each block received records, for state keyed by (entity, block).

    Lets a sink that stores data per batch read only the batches it needs. A block is marked once any
    of its records has the ``mark`` field set. ``needed`` takes the entries, sorted by block and with their
    previous batch IDs, plus a mask of the changing blocks, and returns a mask of the entries required.
    """

    mark: str
    needed: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def enter(
        self, state: bytes, incoming: np.ndarray
    ) -> tuple[bytes, dict[str, np.ndarray]]:
        """Upsert this batch's entries and return the new state with pointers to the required earlier batches."""
        all_entries = np.concatenate(
            [np.frombuffer(state, _DIRECTORY_ENTRY_DTYPE), incoming]
        )
        entries = all_entries[np.unique(all_entries["block"], return_index=True)[1]]
        entries["marked"] = np.isin(
            entries["block"], all_entries["block"][all_entries["marked"]]
        )
        changing = np.isin(entries["block"], incoming["block"])
        pointers = entries[self.needed(entries, changing) & (entries["batch"] >= 0)]
        entries["batch"][changing] = int(
            TaskContext.get().getLocalProperty("streaming.sql.batchId")
        )
        return entries.tobytes(), {
            "block": pointers["block"],
            "batch": pointers["batch"],
            "is_pointer": True,
        }


def with_packed_state(
    df: DataFrame,
    keys: Sequence[str],
    compact_fn: CompactFn,
    update_fn: UpdateFn,
    output_schema: str,
    output_mode: str,
    widths: Mapping[str, int] | None = None,
    directory: BlockDirectory | None = None,
) -> DataFrame:
    """Call ``update_fn`` once per key and micro-batch. Returns the keys and the columns in ``output_schema``.

    Keys must be bigints. All other input and output columns must be non-null numbers, booleans or arrays
    of the given ``widths``. With a ``directory``, the output also includes rows flagged ``is_pointer``
    that carry only the keys and a ``batch``.
    """
    keys, key_schema = list(keys), df.select(*keys).schema.toDDL()
    pointer_schema = ", is_pointer boolean, batch bigint" if directory else ""
    result_schema = StructType.fromDDL(f"{key_schema}, {output_schema}{pointer_schema}")
    input_dtype, output_dtype = (
        _schema_to_dtype(schema, widths or {})
        for schema in (df.drop(*keys).schema, result_schema)
    )

    def serialize_by_key(batch: pa.RecordBatch) -> Iterator[tuple]:
        records = np.empty(len(batch), input_dtype)
        for name in input_dtype.names:
            shape = input_dtype[name].shape
            records[name] = (
                to_matrix(batch[name], *shape) if shape else batch[name].to_numpy(False)
            )
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise([*run_starts(*key_columns), len(records)]):
            key, key_records = [
                column.item(start) for column in key_columns
            ], compact_fn(records[start:end])
            yield from ((*key, value) for value in _serialize_records(key_records))
            if directory:
                yield key[0], _DIRECTORY_KEY, np.array(
                    (key[1], -1, key_records[directory.mark].any()),
                    _DIRECTORY_ENTRY_DTYPE,
                ).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(
            batches, _MAX_CHUNK_BYTES // (input_dtype.itemsize + 8 * len(keys))
        ):
            packed_rows = serialize_by_key(
                batch.sort_by([(key, "ascending") for key in keys])
            )
            yield pa.record_batch(
                list(map(list, zip(*packed_rows, strict=True))), [*keys, "records"]
            )

    def update_group_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_bytes = bytes(state.get[0]) if state.exists else b""
        if directory and key[1] == _DIRECTORY_KEY:
            entry_bytes = b"".join(
                value for chunk in chunks for value in chunk["records"]
            )
            result = directory.enter(
                state_bytes, np.frombuffer(entry_bytes, _DIRECTORY_ENTRY_DTYPE)
            )
        else:
            records = np.empty(0, input_dtype)
            for chunk in chunks:
                records = compact_fn(
                    np.frombuffer(
                        b"".join([records.tobytes(), *chunk["records"]]), input_dtype
                    )
                )
            result = update_fn(state_bytes, records)
        if result:
            state.update(result[:1])
            columns = dict(zip(keys, key, strict=True)) | result[1]
            yield pd.DataFrame(
                {"records": _serialize_records(_build_records(columns, output_dtype))}
            )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = np.frombuffer(
                b"".join(batch["records"].to_pylist()), output_dtype
            )
            columns = (records[name].copy() for name in output_dtype.names)
            yield pa.record_batch(
                [
                    to_list_array(column) if column.ndim > 1 else column
                    for column in columns
                ],
                list(output_dtype.names),
            )

    return (
        df.mapInArrow(pack, f"{key_schema}, records binary")
        .groupBy(*keys)
        .applyInPandasWithState(
            update_group_state,
            "records binary",
            "state binary",
            output_mode,
            GroupStateTimeout.NoTimeout,
        )
        .mapInArrow(unpack, result_schema)
    )


def _schema_to_dtype(schema: StructType, widths: Mapping[str, int]) -> np.dtype:
    return np.dtype(
        [
            (
                (
                    field.name,
                    _NUMPY_TYPES[field.dataType.elementType.simpleString()],
                    (widths[field.name],),
                )
                if field.name in widths
                else (field.name, _NUMPY_TYPES[field.dataType.simpleString()])
            )
            for field in schema
        ]
    )


def _build_records(columns: dict[str, np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Build a structured array from columns and scalars, filling missing fields with zeros."""
    records = np.zeros(
        np.broadcast_shapes(*(np.shape(values)[:1] for values in columns.values())),
        dtype,
    )
    for name in columns.keys() & set(dtype.names):
        records[name] = columns[name]
    return records


def _serialize_records(records: np.ndarray) -> list[bytes]:
    payload = records.tobytes()
    chunk_size = max(_VALUE_BYTES // records.itemsize, 1) * records.itemsize
    return [
        payload[start : start + chunk_size]
        for start in range(0, len(payload), chunk_size)
    ]
