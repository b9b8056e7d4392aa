"""Files on shared storage, opened inside tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def open_storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there. HDFS needs ``libhdfs`` on the executors."""
    if "://" not in folder:
        folder = "file://" + re.sub(r"^file:", "", folder)
    return fs.FileSystem.from_uri(folder)
