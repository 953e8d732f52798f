"""Access to shared storage from executor tasks."""

import re

from pyarrow import fs

from spate.session import shipped


@shipped
def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow file system and path."""
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
