"""What Python code needs in order to run on the executors."""

import sys
from urllib.parse import urlsplit

import pyarrow.fs
from pyspark import cloudpickle

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def register_pickle_by_value(module_name: str) -> None:
    """Send a module's functions inside the tasks that use them.

    Executors then need only NumPy and PyArrow, not an installed copy of this library.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system behind a qualified Hadoop path, and the path within it."""
    scheme = urlsplit(uri).scheme
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(
        _ARROW_SCHEMES.get(scheme, scheme) + uri[len(scheme) :]
    )


register_pickle_by_value(__name__)
