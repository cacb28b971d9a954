"""Neural-network classifiers as ``pyspark.ml`` estimators and models."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from shardlearn.functions.vectors import from_ml_vector
from shardlearn.kernels.network import Network, seeded_rng
from shardlearn.kernels.training import Classification
from shardlearn.operators import wide_networks
from shardlearn.operators.features import (
    ColumnRoles,
    FeatureEncoder,
    FeatureEncoderModel,
)
from shardlearn.operators.metrics import split_report
from shardlearn.operators.profiling import class_count, feature_dimension
from shardlearn.operators.scoring import predict_class, predict_scores
from shardlearn.operators.shards import assign_random_shards
from shardlearn.operators.training import train
from shardlearn.operators.wide_networks import WideNetwork
from shardlearn.settings import ARRAY_CLASSIFIER, TABULAR_CLASSIFIER, TrainingSpec
from shardlearn.sources.models import TableBackedModel
from shardlearn.sources.networks import load_network, save_network
from shardlearn.sources.storage import (
    list_committed_versions,
    folder_number,
    glob_paths,
    get_next_folder_number,
)

_SCHEDULE_PARAMS = ("epochs", "batch_size", "n_shards")


def _int_or_none(value) -> int | None:
    return None if value is None else TypeConverters.toInt(value)


class _ClassifierParams(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    """Params shared by the classifier and its fitted model, and persisted with the model."""

    key = Param(
        Params._dummy(),
        "key",
        "columns that identify a row",
        TypeConverters.toListString,
    )
    epochs = Param(
        Params._dummy(), "epochs", "passes over the rows", TypeConverters.toInt
    )
    batch_size = Param(
        Params._dummy(), "batch_size", "rows per update, or None for all", _int_or_none
    )
    n_shards = Param(
        Params._dummy(),
        "n_shards",
        "workers, or None to follow the row count",
        _int_or_none,
    )
    network_spec = Param(
        Params._dummy(), "network_spec", "the other fields of the TrainingSpec"
    )
    width = Param(
        Params._dummy(), "width", "slots in a vector, or None to find out", _int_or_none
    )
    n_classes = Param(
        Params._dummy(), "n_classes", "classes, or None to count them", _int_or_none
    )
    checkpoint_dir = Param(
        Params._dummy(), "checkpoint_dir", "where epochs are stored, or None"
    )
    measured = Param(
        Params._dummy(),
        "measured",
        "roles that the history covers",
        TypeConverters.toListString,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            key=[], width=None, n_classes=None, checkpoint_dir=None, measured=[]
        )

    def training_spec(self) -> TrainingSpec:
        """Build a ``TrainingSpec`` from the current params."""
        fields = self.getOrDefault("network_spec") | {
            name: self.getOrDefault(name) for name in _SCHEDULE_PARAMS
        }
        return TrainingSpec(**fields | {"hidden": tuple(fields["hidden"])})


class NetworkClassifier(
    Estimator, _ClassifierParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Trains a randomly initialized network on a feature vector column and a class index column.

    Features can be dense or sparse ``pyspark.ml`` vectors, arrays, the encoder's sparse structs or packed
    images. Rows are assigned to shards and the validation split by a hash of ``key``, or of their content
    if no key is given. Extra keyword arguments set params and override the spec; see ``train`` for details.
    """

    def __init__(
        self,
        spec: TrainingSpec = ARRAY_CLASSIFIER,
        key: Sequence[str] = (),
        labelCol="label",
        **params,
    ):
        super().__init__()
        fields = asdict(spec)
        schedule = {name: fields.pop(name) for name in _SCHEDULE_PARAMS}
        self.setParams(
            network_spec=fields, key=key, labelCol=labelCol, **schedule | params
        )

    def setParams(self, **params) -> "NetworkClassifier":
        """Set params by name."""
        return self._set(**params)

    def _fit(self, dataset: DataFrame) -> "NetworkModel":
        spec, (key, width, n_classes) = self.training_spec(), map(
            self.getOrDefault, ("key", "width", "n_classes")
        )
        vectors = _as_vector_column(dataset, self.getFeaturesCol())
        examples = dataset.select(
            *key, vectors.alias("features"), F.col(self.getLabelCol()).alias("label")
        )
        width = _common_width(examples) if width is None else width
        n_classes = (
            class_count(examples, "label").first().n_classes
            if n_classes is None
            else n_classes
        )
        sizes = spec.sizes(width, max(n_classes, 1))
        is_sparse = isinstance(examples.schema["features"].dataType, StructType)
        if (
            is_sparse
            and sizes[0] * sizes[1] > wide_networks.BROADCAST_WEIGHTS
            and wide_networks.supports_sparse_updates(spec)
        ):
            initial_network = WideNetwork.random(dataset.sparkSession, sizes, spec)
        else:
            initial_network = Network.random(sizes, spec.output, seeded_rng(spec.seed))
        sharded = assign_random_shards(examples, key or examples.columns, spec)
        run = train(
            sharded,
            initial_network,
            Classification(),
            spec,
            *map(self.getOrDefault, ("checkpoint_dir", "measured")),
        )
        model = self._copyValues(NetworkModel(run.network, run.history))
        return model._set(
            n_shards=max(run.n_shards, 1), rescued_epochs=run.rescued_epochs
        )


class NetworkModel(Model, _ClassifierParams, TableBackedModel):
    """Adds ``scores`` and the predicted class index ``prediction`` to a DataFrame with feature vectors.

    A fitted model inherits its classifier's params, with ``n_shards`` set to the number actually used.
    """

    rescued_epochs = Param(
        Params._dummy(),
        "rescued_epochs",
        "epochs with shortened steps",
        TypeConverters.toListInt,
    )

    def __init__(
        self, network: Network | WideNetwork, history: DataFrame | None = None
    ):
        super().__init__()
        self.network, self.history = network, history

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = predict_scores(
            dataset, self.network, _as_vector_column(dataset, self.getFeaturesCol())
        )
        return predict_class(scored, output=self.getPredictionCol())

    def publish(self, spark: SparkSession, path: str) -> None:
        """Write the weights to ``network`` and, for a wide network, ``first_layer``."""
        if isinstance(self.network, WideNetwork):
            self.network.save(spark, path)
        else:
            save_network(spark, self.network, f"{path}/network")

    @classmethod
    def read_published(cls, spark: SparkSession, path: str) -> "NetworkModel":
        """Read weights written by ``publish``."""
        is_wide = list_committed_versions(spark, f"{path}/first_layer")
        return cls(
            WideNetwork.load(spark, path)
            if is_wide
            else load_network(spark, f"{path}/network")
        )


class TabularModel(Model):
    """Combines a fitted feature encoder and a network into one model that scores raw tabular data.

    Adds ``scores``, the predicted label string as ``prediction``, and its ``score``. All are null for
    rows the encoder produces no features for. Also adds ``label_index`` if the input has the label column.
    """

    def __init__(self, encoder: FeatureEncoderModel, classifier: NetworkModel):
        super().__init__()
        self.encoder = encoder
        self.classifier = classifier

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoder = self.encoder
        scored = self.classifier.transform(
            encoder.transform(dataset)
        ).withColumnRenamed("prediction", "_class")
        decoded = encoder.vocabulary.decode(
            scored, encoder.roles.label, "_class", "prediction", encoder.key_of(dataset)
        )
        return decoded.withColumn("score", F.array_max("scores")).drop(
            "_class", "features"
        )

    def save(self, path: str) -> None:
        """Save the encoder and classifier as a new generation. Classifier metadata goes last, as the commit marker."""
        spark = self.encoder.vocabulary.table.sparkSession
        generation_dir = (
            f"{path}/generation={get_next_folder_number(spark, path, 'generation')}"
        )
        self.encoder.publish(spark, f"{generation_dir}/encoder")
        self.classifier.write().session(spark).save(f"{generation_dir}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TabularModel":
        """Load the latest committed generation written by ``save``."""
        metadata_files = glob_paths(
            spark, f"{path}/generation=*/classifier/metadata/part-*"
        )
        if not metadata_files:
            raise FileNotFoundError(f"no complete model at {path}")
        generation_dir = max(
            (file.rpartition("/classifier/")[0] for file in metadata_files),
            key=folder_number,
        )
        encoder = FeatureEncoderModel.read_published(spark, f"{generation_dir}/encoder")
        return cls(
            encoder,
            NetworkModel.read().session(spark).load(f"{generation_dir}/classifier"),
        )


def fit_tabular_classifier(
    df: DataFrame,
    roles: ColumnRoles,
    spec: TrainingSpec = TABULAR_CLASSIFIER,
    handle_invalid: str = "keep",
    **params,
) -> TabularModel:
    """Fit a feature encoder and a network on complete rows. By default, unseen categories encode as all zeros."""
    encoder = FeatureEncoder(roles, handle_invalid).fit(df)
    return TabularModel(
        encoder, build_classifier(encoder, spec, **params).fit(encoder.transform(df))
    )


def build_classifier(
    encoder: FeatureEncoderModel, spec: TrainingSpec, **params
) -> NetworkClassifier:
    """Build a classifier for the encoder's output, using the encoder's dimensions to avoid scanning the data."""
    dimensions = {"width": encoder.width, "n_classes": encoder.n_classes}
    return NetworkClassifier(
        spec, encoder.roles.key, "label_index", **dimensions | params
    )


def fit_array_classifier(
    df: DataFrame, key: Sequence[str], spec: TrainingSpec = ARRAY_CLASSIFIER, **params
) -> NetworkModel:
    """Fit a network on precomputed ``features`` and ``label`` columns."""
    return NetworkClassifier(spec, key, **params).fit(df)


def fit_score_report(
    estimator: NetworkClassifier, examples: DataFrame
) -> tuple[NetworkModel, DataFrame]:
    """Fit once on the rows whose ``split`` is ``train``, then score both splits in one pass."""
    model = estimator.fit(examples.filter(F.col("split") == "train"))
    renames = {
        estimator.getLabelCol(): "label_index",
        estimator.getPredictionCol(): "prediction",
    }
    return model, split_report(
        model.transform(examples).withColumnsRenamed(renames), model.network.sizes[-1]
    )


def _as_vector_column(dataset: DataFrame, column: str) -> Column:
    return (
        from_ml_vector(column)
        if isinstance(dataset.schema[column].dataType, VectorUDT)
        else F.col(column)
    )


def _vector_width(dataset: DataFrame) -> Column:
    data_type = dataset.schema["features"].dataType
    features = F.col("features")
    if isinstance(data_type, StructType):
        return features["size"]
    return (
        F.length(features)
        if isinstance(data_type, BinaryType)
        else F.array_size(features)
    )


def _common_width(dataset: DataFrame) -> int:
    width_stats = feature_dimension(dataset, _vector_width(dataset)).first()
    if width_stats.ragged or width_stats.n_missing or not width_stats.n_rows:
        raise ValueError(
            f"every row needs features of one width, found {width_stats.asDict()}"
        )
    return width_stats.max_width
