"""Python worker setup required by the operators in this subpackage."""

from __future__ import annotations

import io
import weakref
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from campaign_engine.sources import filesystem
from campaign_engine.workspace import new_run_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Words, hashes or token ids take about 20x the batch size in worker memory.
BATCH_BYTES = 6 * 1024 * 1024

_PACKAGE = Path(__file__).resolve().parents[1]
_prepared_contexts: weakref.WeakSet = weakref.WeakSet()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and limit the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    with _prepare_lock:
        # A non-directory package was loaded from an archive, which spark-submit already distributes.
        if spark.sparkContext not in _prepared_contexts and _PACKAGE.is_dir():
            archive_path = f"{new_run_folder(spark, 'code')}/{_PACKAGE.name}.zip"
            filesystem.write_bytes(spark, archive_path, _zip_package())
            spark.sparkContext.addPyFile(filesystem.qualify_path(spark, archive_path))
            _prepared_contexts.add(spark.sparkContext)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
