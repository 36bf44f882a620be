"""Distribute this package to executors so that Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tiffin.storage.files import ManagedFolder, write_bytes
from tiffin.storage.scratch import get_shared_root

_PACKAGE_DIR = Path(__file__).parent
_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the package's modules to all current and future executors, once per application.

    No-op if the package was imported from an archive (e.g. `--py-files`), as executors have it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        folder = ManagedFolder(spark, get_shared_root(spark), "tiffin-code")
        folder.remove_on_exit()
        path = f"{folder.path}/{folder.name}.zip"
        write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)
