"""Candidate generation for the Jaccard join: assign potentially similar documents to shared buckets.

Documents with identical shingle sets are treated as one set, identified by its hash, ``set_id``.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardlearn.llm.frames import with_join_hint, checkpoint_and_reset_stats
from shardlearn.llm.kernels.partenum import PartEnum
from shardlearn.llm.kernels.ragged import (
    Ragged,
    find_sorted,
    from_list_array,
    run_start_mask,
    rebatch_by_text_bytes,
)
from shardlearn.llm.kernels.words import mix64, shingle_sets
from shardlearn.operators.partitioning import get_shuffle_partitions
from shardlearn.operators.shards import MAX_TASKS

# A task holds the signatures of about this many shingles at a time.
SHINGLES_PER_SHARD = 1 << 20
SHINGLES_PER_LOT = 1 << 19

_SIGNATURE_COUNTS_SCHEMA = (
    "receiver bigint, sender bigint, "
    "signatures array<bigint>, n_holders array<bigint>, n_private array<bigint>, leaders array<bigint>"
)

# Sentinel set id for a signature that is shared by multiple sets within one batch.
_MULTIPLE_SETS = 0


def compute_set_stats(
    texts: DataFrame, scheme: PartEnum, shingle_size: int
) -> DataFrame:
    """Compute each document's ``set_id``, shingle and signature counts, and how many signatures a match must share."""

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_bytes(batches):
            sets = shingle_sets(chunk["text"], shingle_size)
            set_sigs = scheme.sign(sets)
            n_signatures = np.bincount(
                set_sigs.owners[set_sigs.signings], minlength=len(chunk)
            )
            min_shared = n_signatures + 1
            np.minimum.at(min_shared, set_sigs.owners, set_sigs.least_shared)
            columns = [
                chunk["doc_id"],
                _compute_set_ids(sets),
                sets.sizes,
                n_signatures,
                min_shared,
            ]
            yield pa.record_batch(columns, names)

    names = ["doc_id", "set_id", "n_shingles", "n_signatures", "least_shared"]
    return checkpoint_and_reset_stats(
        texts.mapInArrow(compute_stats, ", ".join(f"{name} bigint" for name in names))
    )


def count_shared_signatures(
    texts: DataFrame, scheme: PartEnum, shingle_size: int, n_shingles: int
) -> DataFrame:
    """Return ``set_id`` and ``n_shared``, an upper bound on the number of signatures it shares with other sets.

    This is the only shuffle of all signatures, so they are packed into arrays of 32-bit keys, one array
    per bounded-size shard. Key collisions and heavily duplicated sets can only increase a count.
    """
    n_shards = max(
        math.ceil(n_shingles / SHINGLES_PER_SHARD), get_shuffle_partitions(texts)
    )

    def shard_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_bytes(batches, 2 << 20):
            sets = shingle_sets(chunk["text"], shingle_size)
            set_sigs = scheme.sign(sets)
            yield _partition_signatures(
                set_sigs.values,
                _compute_set_ids(sets)[set_sigs.owners][set_sigs.signings],
                n_shards,
            )

    def count_shared(shard: pa.Table) -> pa.Table:
        keys = from_list_array(shard["keys"]).values
        set_ids = from_list_array(shard["holders"]).values
        is_shared, _ = _flag_shared_keys(keys, set_ids)
        ids_and_counts = np.unique(
            set_ids[is_shared & (set_ids != _MULTIPLE_SETS)], return_counts=True
        )
        shard_ids, lists = _collect_lists_by_key(
            ids_and_counts[0] % n_shards, ids_and_counts
        )
        return pa.table([shard_ids, *lists], ["shard", "holders", "counts"])

    def sum_counts(shard: pa.Table) -> pa.Table:
        set_ids, inverse = np.unique(
            from_list_array(shard["holders"]).values, return_inverse=True
        )
        n_shared = np.bincount(inverse, from_list_array(shard["counts"]).values)
        return pa.table({"set_id": set_ids, "n_shared": n_shared.astype(np.int64)})

    # Sort so that a retried task produces the same batches and routes each signature to the same shard.
    sharded = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        shard_signatures, "shard bigint, keys array<int>, holders array<bigint>"
    )
    schema = "shard bigint, holders array<bigint>, counts array<bigint>"
    counts = _group_one_key_per_partition(sharded, "shard", n_shards).applyInArrow(
        count_shared, schema
    )
    return _group_one_key_per_partition(counts, "shard", n_shards).applyInArrow(
        sum_counts, "set_id bigint, n_shared bigint"
    )


def _partition_signatures(
    signatures: np.ndarray, set_ids: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Route each signature to its shard once, regardless of how many sets in the batch contain it.

    Sets that share a signature are sent together to a shard chosen with a per-batch salt and counted
    there, so even a signature found in a third of the corpus does not cause skew.
    """
    is_shared, is_first = _flag_shared_keys(signatures, set_ids)
    shard_hashes = (signatures >> 32).astype(np.int64)
    salt = int(signatures.sum() >> 32)
    shard_ids = (
        np.concatenate([shard_hashes[is_first], shard_hashes[is_shared] + salt])
        % n_shards
    )
    keys = np.concatenate([signatures[is_first], signatures[is_shared]]).astype(
        np.int32
    )
    set_ids = np.concatenate(
        [np.where(is_shared, _MULTIPLE_SETS, set_ids)[is_first], set_ids[is_shared]]
    )
    shard_ids, lists = _collect_lists_by_key(shard_ids, (keys, set_ids))
    return pa.record_batch([shard_ids, *lists], ["shard", "keys", "holders"])


def _flag_shared_keys(
    keys: np.ndarray, set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: entries whose key occurs in multiple sets, and one representative entry per key."""
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    run_ids = np.cumsum(is_run_start) - 1
    is_shared_run = np.zeros(len(keys), bool)
    is_shared_run[run_ids[run_start_mask(set_ids[order]) & ~is_run_start]] = True
    is_shared = np.zeros(len(keys), bool)
    is_first = np.ones(len(keys), bool)
    is_shared[order[is_shared_run[run_ids]]], is_first[order[~is_run_start]] = (
        True,
        False,
    )
    return is_shared, is_first


def fetch_shingles(
    texts: DataFrame, candidates: DataFrame, shingle_size: int
) -> DataFrame:
    """Add ``shingles`` to ``candidates`` (``doc_id``, ``set_id``, ``n_private``), computed from the document texts."""

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_bytes(batches):
            sets = shingle_sets(chunk["text"], shingle_size)
            lists = Ragged(sets.values.view(np.int64), sets.bounds).to_arrow()
            matches_set_id = _compute_set_ids(sets) == chunk["set_id"].to_numpy()
            yield chunk.select(["doc_id", "set_id", "n_private"]).append_column(
                "shingles", lists
            ).filter(matches_set_id)

    joined = texts.join(
        with_join_hint(checkpoint_and_reset_stats(candidates)), "doc_id"
    )
    shingled = joined.mapInArrow(
        add_shingles,
        "doc_id bigint, set_id bigint, n_private bigint, shingles array<bigint>",
    )
    return checkpoint_and_reset_stats(shingled.dropDuplicates(["set_id"]))


def select_rare_signatures(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return the ``buckets``, ``anchor`` and ``distant`` flag for each set that can still have a match.

    This is prefix filtering: a set keeps its rarest signatures until any match must share at least one,
    and those that also occur in other sets become its buckets. Similar sets therefore share a bucket,
    while signatures of common passages are pruned. Among the sets containing a signature, the one with
    the lowest ``n_private`` is its leader. A set's anchor is the most frequent leader of its signatures.

    Shingles are counted along with the signatures. A set is distant if so many of its shingles are unique
    to it that it cannot be similar to another distant set. This is typical of pages built from one template.

    Sets are partitioned by the ``lot`` column. Each partition pre-aggregates its signature counts, and
    shards sum them and send the totals back, so a signature is shuffled once per partition regardless of
    how many sets contain it.
    """
    n_shingles = sets.agg(F.zeroifnull(F.sum(F.size("shingles")))).first()[0]
    n_partitions = max(
        math.ceil(n_shingles / SHINGLES_PER_LOT), get_shuffle_partitions(sets)
    )

    def count_signatures(partition: pa.Table) -> pa.Table:
        shingles = get_shingles(partition)
        set_sigs = scheme.sign(shingles)
        values = np.concatenate([set_sigs.values, shingles.values]).view(np.int64)
        row_indices = np.concatenate(
            [set_sigs.owners[set_sigs.signings], shingles.owners]
        )
        set_columns = (
            partition[name].to_numpy()[row_indices] for name in ("n_private", "set_id")
        )
        local_counts = _Tally(
            values, np.ones(len(values), np.int64), *set_columns
        ).merged()[0]
        return local_counts.addressed(
            local_counts.signatures % n_partitions, sender=partition["lot"][0].as_py()
        )

    def sum_counts(shard: pa.Table) -> pa.Table:
        totals, inverse = _Tally.received(shard).merged()
        senders = np.repeat(
            shard["sender"].to_numpy(), from_list_array(shard["signatures"]).sizes
        )
        is_shared = totals.n_holders[inverse] > 1
        return _Tally(*(column[inverse[is_shared]] for column in totals)).addressed(
            senders[is_shared], sender=0
        )

    def select_buckets(partition: pa.Table, totals: pa.Table) -> pa.Table:
        shingles = get_shingles(partition)
        shared_counts = _Tally.received(totals).merged()[0]
        set_sigs = scheme.sign(shingles)
        sizes = shingles.sizes
        signatures = set_sigs.values.view(np.int64)
        row_indices = set_sigs.owners[set_sigs.signings]
        shared_sigs, positions = find_sorted(shared_counts.signatures, signatures)
        frequencies = np.ones(len(signatures), np.int64)
        frequencies[shared_sigs] = shared_counts.n_holders[positions]
        prefix = scheme.rarest(set_sigs, frequencies)
        prefix = prefix[frequencies[prefix] > 1]
        rows, anchors = _most_common(
            row_indices[shared_sigs], shared_counts.leaders[positions]
        )
        buckets = Ragged(
            signatures[prefix],
            np.searchsorted(row_indices[prefix], np.append(rows, len(partition))),
        )
        shared_shingles = find_sorted(
            shared_counts.signatures, shingles.values.view(np.int64)
        )[0]
        max_overlap = np.bincount(
            shingles.owners[shared_shingles], minlength=len(partition)
        )[rows]
        sizes = sizes[rows]
        is_distant = ~scheme.is_similar(max_overlap, sizes, sizes)
        candidates = pa.table(
            [partition["set_id"].take(rows), anchors, is_distant, buckets.to_arrow()],
            schema.names,
        )
        return candidates.filter(scheme.is_similar(max_overlap, sizes, max_overlap))

    schema = StructType.fromDDL(
        "set_id bigint, anchor bigint, distant boolean, buckets array<bigint>"
    )
    partitions = _group_one_key_per_partition(
        sets.withColumn("lot", F.pmod("set_id", F.lit(n_partitions))),
        "lot",
        n_partitions,
    )
    counts = _group_one_key_per_partition(
        partitions.applyInArrow(count_signatures, _SIGNATURE_COUNTS_SCHEMA),
        "receiver",
        n_partitions,
    )
    cogrouped = partitions.cogroup(
        _group_one_key_per_partition(
            counts.applyInArrow(sum_counts, _SIGNATURE_COUNTS_SCHEMA),
            "receiver",
            n_partitions,
        )
    )
    return checkpoint_and_reset_stats(cogrouped.applyInArrow(select_buckets, schema))


def _group_one_key_per_partition(
    df: DataFrame, key_col: str, n_keys: int
) -> GroupedData:
    """Group by an integer key below ``n_keys``, used as the partition id. Hashing so few keys would cause skew."""
    keyed_df = df.withColumn(key_col, F.col(key_col).cast("int"))
    return keyed_df.repartitionById(min(n_keys, MAX_TASKS), key_col).groupBy(key_col)


class _Tally(NamedTuple):
    """Per-signature aggregates: the number of sets containing it, and its leader's private signature count and id."""

    signatures: np.ndarray
    n_holders: np.ndarray
    n_private: np.ndarray
    leaders: np.ndarray

    @classmethod
    def received(cls, table: pa.Table) -> "_Tally":
        return cls(*(from_list_array(table[name]).values for name in cls._fields))

    def merged(self) -> tuple["_Tally", np.ndarray]:
        """Aggregate by signature; return the result in ascending order and each input entry's index in it."""
        signatures, inverse = np.unique(self.signatures, return_inverse=True)
        n_private, leaders = np.full((2, len(signatures)), np.iinfo(np.int64).max)
        np.minimum.at(n_private, inverse, self.n_private)
        is_minimum = self.n_private == n_private[inverse]
        np.minimum.at(leaders, inverse[is_minimum], self.leaders[is_minimum])
        return (
            _Tally(
                signatures,
                np.bincount(inverse, self.n_holders).astype(np.int64),
                n_private,
                leaders,
            ),
            inverse,
        )

    def addressed(self, receivers: np.ndarray, sender: int) -> pa.Table:
        """Pack the entries into one row of arrays per receiver."""
        keys, lists = _collect_lists_by_key(receivers, self)
        return pa.table(
            [keys, np.full(len(keys), sender), *lists],
            ["receiver", "sender", *self._fields],
        )


def _collect_lists_by_key(
    keys: np.ndarray, columns: Iterable[np.ndarray]
) -> tuple[np.ndarray, list[pa.Array]]:
    """Return the distinct keys and each column grouped into one list per key. Keys must be small and non-negative."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return keys[order[starts]], [
        Ragged(column[order], np.append(starts, len(order))).to_arrow()
        for column in columns
    ]


def _most_common(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the most common value for each, breaking ties by the smallest value."""
    grouped = pa.table({"owner": keys, "value": values}).group_by(
        ["owner", "value"], use_threads=False
    )
    keys, values, counts = (
        column.to_numpy() for column in grouped.aggregate([([], "count_all")]).columns
    )
    order = np.lexsort((values, -counts, keys))
    mode_indices = order[run_start_mask(keys[order])]
    return keys[mode_indices], values[mode_indices]


def get_shingles(rows: pa.RecordBatch | pa.Table, column: str = "shingles") -> Ragged:
    values, offsets = from_list_array(rows[column])
    return Ragged(values.view(np.uint64), offsets)


def _compute_set_ids(sets: Ragged) -> np.ndarray:
    return mix64(sets.sums()).view(np.int64)
