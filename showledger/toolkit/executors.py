"""Code distribution and file system access for Python tasks on executors."""

from __future__ import annotations

import uuid
import zipfile
from functools import cache
from pathlib import Path
from urllib.parse import quote

from pyarrow import fs
from pyspark import SparkContext, SparkFiles


@cache
def share_library(sc: SparkContext) -> None:
    """Ship this package to the executors once per context, so it need not be installed on them."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive that spark-submit already distributes.
    archive_path = Path(
        SparkFiles.getRootDirectory(),
        "code",
        f"{package_dir.name}-{uuid.uuid4().hex}.zip",
    )
    archive_path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(archive_path, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    sc.addPyFile(str(archive_path))


def resolve_arrow_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop URI to a PyArrow file system and a path within it."""
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )
