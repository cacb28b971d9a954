"""Feature encoding from a list of slot definitions, such as those saved alongside a network."""

import json
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shardlearn.functions.vectors import sparse_vector
from shardlearn.kernels.network import Network


@dataclass(frozen=True)
class SlotEncoder:
    """Encoder defined by ``(slot, source_column, kind, category, divisor)`` rows in network input order."""

    slots: tuple[Row, ...]

    @classmethod
    def for_network(cls, slots_df: DataFrame, network: Network) -> "SlotEncoder":
        """Collect the slot definitions and validate that they exactly match the network's inputs."""
        n_inputs = network.sizes[0]
        rows = slots_df.orderBy("slot").limit(n_inputs + 1).collect()
        if [row.slot for row in rows] != list(range(n_inputs)):
            raise ValueError(
                f"the encoder's slots are not the network's {n_inputs} inputs"
            )
        if unknown_kinds := {row.kind for row in rows} - {"numeric", "indicator"}:
            raise ValueError(f"slots have the unknown kinds {unknown_kinds}")
        return cls(tuple(rows))

    def features(self) -> Column:
        """Build the sparse feature vector with one lookup per column. Categories with no slot encode as all zeros."""
        numeric_slots = [slot for slot in self.slots if slot.kind == "numeric"]
        lookups = defaultdict(lambda: defaultdict(list))
        for slot in self.slots:
            if slot.kind == "indicator":
                lookups[slot.source_column][slot.category].append(slot.slot)
        matched_indices = (
            F.try_element_at(
                F.from_json(
                    F.lit(json.dumps(category_slots)), "map<string, array<int>>"
                ),
                F.col(column),
            )
            for column, category_slots in lookups.items()
        )
        indicators = F.flatten(
            F.array_compact(F.array(*matched_indices).cast("array<array<int>>"))
        )
        indices = F.concat(F.lit([slot.slot for slot in numeric_slots]), indicators)
        scaled = F.array(
            *(F.col(slot.source_column) / slot.divisor for slot in numeric_slots)
        )
        return sparse_vector(
            len(self.slots),
            indices,
            F.concat(scaled, F.array_repeat(F.lit(1.0), F.size(indicators))),
        )
