"""Networks with sparse inputs whose first layer is too large to broadcast.

The first layer is stored as a table of *pages*, each holding the weight rows for a contiguous range
of feature slots. Each shard of examples receives only the rows for its active slots and treats them
as a small local network. The full layer is never loaded on the driver or in a single task.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardlearn.kernels.network import Network, seeded_rng
from shardlearn.operators.partitioning import get_shuffle_partitions
from shardlearn.operators.shards import pack_blocks, records, unpack_blocks
from shardlearn.settings import TrainingSpec
from shardlearn.sources.networks import load_network, save_network
from shardlearn.sources.storage import materialize, publish, read_published

# Maximum number of weights for broadcasting a first layer with sparse inputs.
BROADCAST_WEIGHTS = 1 << 21

PAGE_SLOTS = 1_024

# A subset of a page's slots with one weight row per slot, shuffled to or from a shard.
ROWS_SCHEMA = "page bigint, shard bigint, slots binary, weights binary"

# Rows are scored in shards of 32,768.
_SCORING_SHIFT = 15

# Per-shard callback. Arguments: shard ID, slots in ascending order, their weights, the shard's blocks.
Visitor = Callable[[int, np.ndarray, np.ndarray, list[dict]], Iterator[dict]]


@dataclass(frozen=True)
class WideNetwork:
    """A network whose first-layer weights are distributed in ``pages`` (columns ``page`` and binary ``weights``).

    ``rest`` is a zero-input network holding the remaining parameters, including the first layer's biases.
    """

    pages: DataFrame
    width: int
    precision: str
    rest: Network

    @property
    def sizes(self) -> tuple[int, ...]:
        """The widths of all layers."""
        return (self.width, *self.rest.sizes[1:])

    @classmethod
    def random(
        cls, spark: SparkSession, sizes: Sequence[int], spec: TrainingSpec
    ) -> "WideNetwork":
        """Initialize the same weights as ``Network.random`` for ``spec.seed``, generating pages on the executors."""
        width, n_units = sizes[:2]
        limit = math.sqrt(6 / (width + n_units))

        def create_rng_at(slot: int) -> np.random.Generator:
            return np.random.Generator(
                seeded_rng(spec.seed).bit_generator.advance(slot * n_units)
            )

        def init_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for page_id in map(itemgetter("id"), records(batches)):
                weights = create_rng_at(page_id * PAGE_SLOTS).uniform(
                    -limit, limit, (PAGE_SLOTS, n_units)
                )
                yield pa.record_batch(
                    {
                        "page": [page_id],
                        "weights": [weights.astype(spec.precision).tobytes()],
                    }
                )

        pages = spark.range(math.ceil(width / PAGE_SLOTS)).mapInArrow(
            init_pages, "page bigint, weights binary"
        )
        rest = Network.random((0, *sizes[1:]), spec.output, create_rng_at(width))
        return cls(materialize(pages), width, spec.precision, rest)

    def visit(
        self, blocks: DataFrame, requests: DataFrame, visitor: Visitor, schema: str
    ) -> DataFrame:
        """Apply ``visitor`` to each shard, passing the weights for the slots listed in ``requests``."""
        precision, n_units = self.precision, self.sizes[1]

        def lookup_weights(_: int, rows: Iterator[dict]) -> Iterator[dict]:
            page = np.frombuffer(next(rows)["weights"], precision).reshape(-1, n_units)
            for request in rows:
                yield request | {
                    "weights": page[
                        np.frombuffer(request["slots"], np.int32) % PAGE_SLOTS
                    ].tobytes()
                }

        def visit_shard(shard: int, rows: Iterator[dict]) -> Iterator[dict]:
            rows = list(rows)
            slots, weights = (
                b"".join(row[name] or b"" for row in rows)
                for name in ("slots", "weights")
            )
            first_layer = np.frombuffer(weights, precision).reshape(-1, n_units)
            return visitor(
                shard,
                np.frombuffer(slots, np.int32),
                first_layer,
                [row for row in rows if row["block"]],
            )

        shard_weights = _apply_cogrouped(
            "page", [self.pages, requests], ["shard"], lookup_weights, ROWS_SCHEMA
        )
        return _apply_cogrouped(
            "shard",
            [shard_weights, blocks],
            ["page", "held_out", "part"],
            visit_shard,
            schema,
        )

    def changed_pages(self, deltas: DataFrame) -> DataFrame:
        """Return the pages after adding the weight ``deltas`` (``ROWS_SCHEMA`` rows) in shard order."""
        precision, n_units = self.precision, self.sizes[1]

        def apply_deltas(page_id: int, rows: Iterator[dict]) -> Iterator[dict]:
            page = (
                np.frombuffer(next(rows)["weights"], precision)
                .reshape(-1, n_units)
                .astype(np.float64)
            )
            for delta in rows:
                slots = np.frombuffer(delta["slots"], np.int32) % PAGE_SLOTS
                page[slots] += np.frombuffer(delta["weights"], precision).reshape(
                    -1, n_units
                )
            yield {"page": page_id, "weights": page.astype(precision).tobytes()}

        return materialize(
            _apply_cogrouped(
                "page",
                [self.pages, deltas],
                ["shard"],
                apply_deltas,
                "page bigint, weights binary",
            )
        )

    def with_outputs(
        self, df: DataFrame, features: Column | str, output: str
    ) -> DataFrame:
        """Add the network's outputs for a column of sparse vectors. Null inputs produce null outputs."""
        rest, width = self.rest, self.width

        def predict(
            _: int, slots: np.ndarray, first_layer: np.ndarray, blocks: list[dict]
        ) -> Iterator[dict]:
            batch = reindex_features(unpack_blocks(blocks), slots)
            subnetwork = Network(
                (len(slots), *rest.sizes[1:]),
                rest.output,
                np.append(first_layer, rest.params),
            )
            yield {
                "_row": batch["_row"].to_numpy(),
                output: list(subnetwork.predict_column(batch["features"])),
            }

        indexed = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        vectors = indexed.select(
            "_row", F.shiftright("_row", _SCORING_SHIFT), F.lit(True), features
        )
        vectors = vectors.toDF("_row", "shard", "held_out", "features").where(
            "features is not null"
        )
        vectors = vectors.where(
            F.assert_true(
                F.col("features.size") == width, f"expected {width} slots"
            ).isNull()
        )
        blocks = pack_blocks(vectors, ["shard", "held_out"], ["_row", "features"])
        schema = f"_row array<bigint>, `{output}` array<array<double>>"
        scored = self.visit(blocks, build_slot_requests(blocks), predict, schema)
        outputs = scored.select(F.inline(F.arrays_zip("_row", output)))
        return (
            indexed.drop(output)
            .join(outputs.hint("merge"), "_row", "left")
            .drop("_row")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the pages to ``first_layer`` and the remaining parameters to ``network``."""
        with_metadata = self.pages.withColumns(
            {"width": F.lit(self.width), "precision": F.lit(self.precision)}
        )
        publish(with_metadata, f"{path}/first_layer")
        save_network(spark, self.rest, f"{path}/network")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WideNetwork":
        """Read a network written by ``save``."""
        pages = read_published(spark, f"{path}/first_layer")
        width, precision = pages.select("width", "precision").first()
        return cls(
            pages.select("page", "weights"),
            width,
            precision,
            load_network(spark, f"{path}/network"),
        )


def supports_sparse_updates(spec: TrainingSpec) -> bool:
    """Return whether updates under ``spec`` leave inactive slots' weights unchanged, as wide networks require."""
    return spec.optimizer == "sgd" and spec.batch_size is not None


def build_slot_requests(blocks: DataFrame) -> DataFrame:
    """Return each shard's active slots by page. A shard's blocks must be contiguous within one partition."""

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_blocks in groupby(records(batches), itemgetter("shard")):
            slots = np.sort(
                unpack_blocks(shard_blocks)["features"]
                .field("indices")
                .flatten()
                .unique()
            ).astype(np.int32)
            yield pa.RecordBatch.from_pylist(
                list(iter_page_rows(shard, slots, np.zeros((len(slots), 0)))), schema
            )

    schema = to_arrow_schema(StructType.fromDDL(ROWS_SCHEMA))
    return materialize(blocks.mapInArrow(emit_requests, ROWS_SCHEMA))


def iter_page_rows(
    shard: int, slots: np.ndarray, weights: np.ndarray
) -> Iterator[dict]:
    """Split ascending ``slots`` and their weights into one ``ROWS_SCHEMA`` row per page. Runs on executors."""
    pages, starts = np.unique(slots // PAGE_SLOTS, return_index=True)
    for page, page_slots, page_weights in zip(
        pages.tolist(),
        np.split(slots, starts)[1:],
        np.split(weights, starts)[1:],
        strict=True,
    ):
        yield {
            "page": page,
            "shard": shard,
            "slots": page_slots.tobytes(),
            "weights": page_weights.tobytes(),
        }


def reindex_features(batch: pa.RecordBatch, slots: np.ndarray) -> pa.RecordBatch:
    """Remap sparse ``features`` indices to their positions in the ascending ``slots``. Runs on executors."""
    indices, values = (batch["features"].field(name) for name in ("indices", "values"))
    local_indices = pa.ListArray.from_arrays(
        indices.offsets, np.searchsorted(slots, indices.values)
    )
    sizes = np.full(len(batch), len(slots))
    vectors = pa.StructArray.from_arrays(
        [sizes, local_indices, values], ["size", "indices", "values"]
    )
    return batch.set_column(
        batch.schema.get_field_index("features"), "features", vectors
    )


def _apply_cogrouped(
    key: str,
    dfs: Sequence[DataFrame],
    sort_cols: Sequence[str],
    func: Callable,
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and stream each group to ``func``, sorted by ``sort_cols`` (nulls first)."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group_key, rows in groupby(records(batches), itemgetter(key)):
            yield from (
                pa.RecordBatch.from_pylist([result], arrow_schema)
                for result in func(group_key, rows)
            )

    combined = dfs[0].unionByName(dfs[1], allowMissingColumns=True)
    ordered = combined.repartition(
        get_shuffle_partitions(combined), key
    ).sortWithinPartitions(key, *sort_cols)
    return ordered.mapInArrow(process_partition, schema)
