"""Distribute code, models and rows to Python tasks. Executors don't need this library installed."""

import io
import zipfile
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

from pyspark import Broadcast
from pyspark.sql import SparkSession

from shelfmill.llm.batches import SLICE_BYTES
from shelfmill.session import limit_arrow_batches
from shelfmill.sources.folders import HadoopFolder
from shelfmill.sources.workspace import new_temp_path

_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = "shelfmill-tasks.zip"
_shipped_to: WeakSet = WeakSet()


def prepare_tasks(spark: SparkSession) -> None:
    """Configure a session for operators that run Python on executors.

    Caps Arrow batches at the slice size that tasks process, unless the session sets its own limit.
    Larger batches would be copied several times in off-heap memory.
    """
    limit_arrow_batches(spark, SLICE_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship the library to executors, unless already shipped or loaded from a submitted zip."""
    sc = spark.sparkContext
    if sc in _shipped_to or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    folder = HadoopFolder(spark, new_temp_path(spark, "code"))
    folder.publish_bytes(_ARCHIVE, buffer.getvalue())
    sc.addPyFile(quote(f"{folder.uri}/{_ARCHIVE}", safe="/:@"))
    _shipped_to.add(sc)


def broadcast_model[Model](spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Ship the library and broadcast a model. The model's size must not depend on the corpus."""
    prepare_tasks(spark)
    return spark.sparkContext.broadcast(model)
