"""Distribution of this library to the Python workers on Spark executors."""

import io
import zipfile
from contextvars import Context
from functools import cache
from importlib.resources import files
from threading import Lock

from pyspark import SparkContext
from pyspark.sql import SparkSession

from dockhand.storage import scratch_folder

_SHIP_LOCK = Lock()


def ship_library(context: SparkContext) -> None:
    """Make this library importable on executors, even if it is not installed there."""
    with _SHIP_LOCK:
        _ship_once(context)


@cache
def _ship_once(context: SparkContext) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        stack = [("dockhand", files("dockhand"))]
        while stack:
            name, entry = stack.pop()
            if entry.is_dir():
                stack += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    # Use an empty Context to bypass `brief_scratch` cleanup: executors that start later need the file too.
    path = Context().run(scratch_folder, SparkSession.active()) / "dockhand-library.zip"
    path.create(buffer.getvalue())
    context.addPyFile(path.qualified())
