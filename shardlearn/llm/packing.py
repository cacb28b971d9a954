"""Pack tokenized documents into training sequences using sum-of-squares bin packing."""

from collections.abc import Iterator
from itertools import accumulate, batched
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.llm.frames import select_texts
from shardlearn.llm.kernels.encoder import CHUNK_BYTES, Encoder
from shardlearn.llm.kernels.ragged import rebatch_by_text_bytes
from shardlearn.llm.kernels.sum_of_squares import ID_BYTES, Piece, pack

_COLUMNS = ["sequence_id", "offset", "length", *Piece._fields]
_SEQUENCE_BITS = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    least_gap: int = 16,
    max_open: int = 4096,
) -> DataFrame:
    """Tokenize each row's ``text``, append ``end_id``, and pack into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``sequence_id``, the ``offset`` and ``length`` within the sequence, ``doc_id``,
    ``doc_tokens``, the ``start`` offset within the document, and the ``ids`` as little-endian 32-bit integers.

    Each partition is packed independently in ``doc_id`` order, so token ids are never shuffled and task
    retries are deterministic, but the output depends on the partitioning. Documents longer than ``capacity``
    are split. When a partition ends or reaches ``max_open`` open sequences, the emptiest ones are also
    split to fill gaps of at least ``least_gap``; set ``least_gap`` to ``capacity`` to disable this.

    A null or empty text produces only ``end_id``. Duplicate rows and rows with a null id are each packed,
    placement ties go to the fullest sequence, and empty input gives an empty result.
    """
    if min(capacity, least_gap, max_open) < 1:
        raise ValueError("capacity, least_gap and max_open must be positive")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = None
        for chunk in rebatch_by_text_bytes(batches, CHUNK_BYTES):
            encoder = encoder or Encoder(broadcast_tokenizer.value)
            encoded = encoder.encode(chunk["text"])
            for row_idx, doc_id in enumerate(chunk["doc_id"].to_pylist()):
                ids = encoded.row(row_idx).astype("<u4", copy=False)
                yield Piece(doc_id, len(ids) + 1, 0, ids.tobytes() + end_bytes)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for sequences in batched(
            enumerate(pack(encode(batches), capacity, max_open, least_gap), first_id),
            256,
        ):
            rows = [
                (sequence_id, offset, piece.length, *piece)
                for sequence_id, pieces in sequences
                for piece, offset in zip(
                    pieces, accumulate((piece.length for piece in pieces), initial=0)
                )
            ]
            *int_columns, ids = zip(*rows, strict=True)
            yield pa.record_batch(
                [
                    *(pa.array(column, pa.int64()) for column in int_columns),
                    pa.array(ids),
                ],
                _COLUMNS,
            )

    schema = ", ".join(
        f"{name} {'binary' if name == 'ids' else 'bigint'}" for name in _COLUMNS
    )
    return (
        select_texts(docs)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``ids``.

    Sequences are padded to ``capacity`` unless their length is a power of two, which already batches well.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded = F.rpad(
        ids, padded_length * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )
