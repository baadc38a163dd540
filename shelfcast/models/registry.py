"""Registry for creating models by name and persisting fitted models as JSON files."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from shelfcast.errors import ConfigurationError
from shelfcast.sources.files import Folder

MODELS = {model_cls.name: model_cls for model_cls in ()}

_MODEL_FILE = "model.json"
