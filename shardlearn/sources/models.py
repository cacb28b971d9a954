"""Model persistence compatible with ``pyspark.ml``, so that models can be saved as pipeline stages."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import SparkSession


class TableBackedModel(MLWritable, MLReadable, ABC):
    """A model stored as tables under ``data``. Its params are written last and mark the save as complete."""

    @abstractmethod
    def publish(self, spark: SparkSession, path: str) -> None:
        """Write the model data to ``path``."""

    @classmethod
    @abstractmethod
    def read_published(cls, spark: SparkSession, path: str) -> Self:
        """Load a model from the data written by ``publish``."""

    def write(self) -> MLWriter:
        return _TableModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableModelReader(cls)


class _TableModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.publish(self.sparkSession, f"{path}/data")
        super().saveImpl(path)


class _TableModelReader(DefaultParamsReader):
    def load(self, path: str) -> TableBackedModel:
        metadata = self.loadMetadata(path, self.sparkSession)
        model = self.cls.read_published(self.sparkSession, f"{path}/data")
        self.getAndSetParams(model._resetUid(metadata["uid"]), metadata)
        return model
