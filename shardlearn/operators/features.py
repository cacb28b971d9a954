"""Fit and apply all of a table's feature encoders as a single ``pyspark.ml`` stage."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.operators.columns import is_complete
from shardlearn.operators.encoding import (
    assemble_features,
    index_categories,
    index_label,
    indicator_width,
    standard_scale,
)
from shardlearn.operators.profiling import (
    KURTOSIS_BOUNDS,
    is_heavy_tailed,
    kurtosis_profile,
)
from shardlearn.operators.vocabulary import Vocabulary
from shardlearn.sources.local import create_local_dataframe
from shardlearn.sources.models import TableBackedModel
from shardlearn.sources.storage import publish, read_published

INVALID_POLICIES = ("error", "flag", "keep")


@dataclass(frozen=True)
class ColumnRoles:
    """Column names grouped by role. The ``key`` columns uniquely identify a row."""

    key: Sequence[str]
    categorical: Sequence[str]
    numeric: Sequence[str]
    label: str

    @property
    def inputs(self) -> list[str]:
        """The input columns used to build feature vectors."""
        return [*self.categorical, *self.numeric]


class FeatureEncoder(Estimator):
    """Estimator that fits category vocabularies and selects the numeric columns to scale.

    ``handle_invalid`` controls how the fitted encoder handles invalid rows:

    - ``error``: a null input or an unseen category fails the job.
    - ``flag``: invalid rows get null ``features``, with the cause in a ``reason`` column.
    - ``keep``: an unseen category is encoded as all zeros, and a null input produces null ``features``.
    """

    def __init__(
        self,
        roles: ColumnRoles,
        handle_invalid: str = "error",
        bounds: tuple[float, float] = KURTOSIS_BOUNDS,
    ):
        super().__init__()
        if handle_invalid not in INVALID_POLICIES:
            raise ValueError(
                f"handle_invalid must be one of {INVALID_POLICIES}: {handle_invalid!r}"
            )
        self.roles = roles
        self.handle_invalid = handle_invalid
        self.bounds = bounds

    def _fit(self, dataset: DataFrame) -> "FeatureEncoderModel":
        vocabulary = Vocabulary.fit(
            dataset, [*self.roles.categorical, self.roles.label]
        )
        divisors = {}
        if self.roles.numeric:
            profile_df = kurtosis_profile(dataset, self.roles.numeric)
            heavy_tailed_df = profile_df.filter(
                is_heavy_tailed(F.col("kurtosis"), self.bounds)
            )
            divisors = dict(heavy_tailed_df.select("column_name", "stddev").collect())
        return FeatureEncoderModel(
            self.roles, vocabulary, divisors, self.handle_invalid
        )


class FeatureEncoderModel(Model, TableBackedModel):
    """Fitted encoder that adds a sparse ``features`` vector and, if the label is present, ``label_index``.

    The vector contains the heavy-tailed numeric columns divided by their standard deviation, then the
    one-hot encoded categorical columns, then the remaining numeric columns unscaled.
    """

    def __init__(
        self,
        roles: ColumnRoles,
        vocabulary: Vocabulary,
        divisors: dict[str, float],
        handle_invalid: str,
    ):
        super().__init__()
        self.roles = roles
        self.vocabulary = vocabulary
        self.handle_invalid = handle_invalid
        self.divisors = {
            column: divisors[column] for column in roles.numeric if column in divisors
        }
        self.plain = [column for column in roles.numeric if column not in divisors]
        self.category_sizes = {
            column: vocabulary.sizes[column] for column in roles.categorical
        }
        self.n_classes = vocabulary.sizes[roles.label]
        self.width = len(roles.numeric) + sum(
            map(indicator_width, self.category_sizes.values())
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        roles, key = self.roles, self.key_of(dataset)
        index_sizes = {
            f"{column}_index": size for column, size in self.category_sizes.items()
        }
        scaled_cols = [f"{column}_scaled" for column in self.divisors]
        df = index_categories(dataset, roles.categorical, self.vocabulary, key)
        df = standard_scale(df, self.divisors, "_scaled")
        df = assemble_features(
            df, [*scaled_cols, *index_sizes, *self.plain], index_sizes
        )
        df = self._handle_invalid_rows(df).drop(*index_sizes, *scaled_cols)
        return (
            index_label(df, roles.label, self.vocabulary, key)
            if roles.label in dataset.columns
            else df
        )

    def key_of(self, dataset: DataFrame) -> list[str]:
        """Return columns that distribute rows evenly: the key columns if all are present, else the input columns."""
        return (
            list(self.roles.key)
            if set(self.roles.key) <= set(dataset.columns)
            else self.roles.inputs
        )

    def _handle_invalid_rows(self, encoded_df: DataFrame) -> DataFrame:
        reason = F.when(~is_complete(self.roles.inputs), "incomplete")
        if self.handle_invalid != "keep":
            for column in self.roles.categorical:
                reason = reason.when(
                    F.col(f"{column}_index").isNull(), f"unseen_{column}"
                )
        features = F.when(reason.isNull(), F.col("features"))
        if self.handle_invalid == "error":
            features = features.otherwise(
                F.raise_error(F.concat(F.lit("cannot encode a row: "), reason))
            )
        flag_cols = {"reason": reason} if self.handle_invalid == "flag" else {}
        return encoded_df.withColumns({"features": features, **flag_cols})

    def layout(self) -> DataFrame:
        """Return ``(slot, column_name, kind, category, divisor)`` for each slot of the feature vector.

        The result is empty if the encoder was fitted on an empty dataset.
        """
        spark = self.vocabulary.table.sparkSession
        unscaled_offset = self.width - len(self.plain)
        numeric_rows = [
            *(
                (slot, column, "scaled", None, self.divisors[column])
                for slot, column in enumerate(self.divisors)
            ),
            *(
                (slot, column, "plain", None, None)
                for slot, column in enumerate(self.plain, unscaled_offset)
            ),
        ]
        slot_ranges, offset = [], len(self.divisors)
        for column, size in self.category_sizes.items():
            slot_ranges.append((column, offset, indicator_width(size)))
            offset += indicator_width(size)
        slot_ranges_df = create_local_dataframe(
            spark, slot_ranges, "column_name string, start bigint, width bigint"
        )
        indicators_df = (
            self.vocabulary.table.join(slot_ranges_df, "column_name")
            .filter("category_index < width")
            .selectExpr(
                "start + category_index AS slot",
                "column_name",
                "'indicator' AS kind",
                "category",
            )
        )
        schema = "slot bigint, column_name string, kind string, category string, divisor double"
        numeric_df = create_local_dataframe(
            spark, numeric_rows if any(self.vocabulary.sizes.values()) else [], schema
        )
        return numeric_df.unionByName(indicators_df, allowMissingColumns=True)

    def publish(self, spark: SparkSession, path: str) -> None:
        """Save the encoder. Settings are stored in the vocabulary table so that both are updated atomically."""
        settings = {
            "roles": asdict(self.roles),
            "divisors": self.divisors,
            "handle_invalid": self.handle_invalid,
        }
        settings_df = create_local_dataframe(
            spark, [(json.dumps(settings),)], "settings string"
        )
        publish(
            self.vocabulary.table.unionByName(settings_df, allowMissingColumns=True),
            path,
        )

    @classmethod
    def read_published(cls, spark: SparkSession, path: str) -> "FeatureEncoderModel":
        """Load an encoder saved by ``publish``."""
        stored_df = read_published(spark, path)
        has_settings = F.col("settings").isNotNull()
        [(settings_json,)] = stored_df.filter(has_settings).select("settings").collect()
        settings = json.loads(settings_json)
        roles = ColumnRoles(**settings["roles"])
        vocabulary_df = stored_df.filter(~has_settings).drop("settings")
        vocabulary = Vocabulary.from_table(
            vocabulary_df, [*roles.categorical, roles.label]
        )
        return cls(roles, vocabulary, settings["divisors"], settings["handle_invalid"])


def feature_pipeline(
    df: DataFrame, roles: ColumnRoles
) -> tuple[FeatureEncoderModel, DataFrame]:
    """Fit an encoder on ``df`` and return it with the encoded data. Rows must have no missing values."""
    encoder = FeatureEncoder(roles).fit(df)
    return encoder, encoder.transform(df)
