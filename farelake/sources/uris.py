"""Helpers for accessing individual landed files by their Spark URIs."""

from __future__ import annotations

import re
from urllib.parse import unquote, urlsplit

from pyarrow import NativeFile, fs

from farelake.storage.location import to_arrow_uri


def escape_glob_path(uri: str) -> str:
    """Decode a URI and escape glob characters so that Spark reads it as a literal path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


class FileOpener:
    """Opens files by URI within a task, caching one file system client per scheme and host."""

    def __init__(self) -> None:
        self._stores: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}

    def open(self, uri: str) -> NativeFile:
        """Open a file for random-access reads."""
        scheme, host, path, *_ = urlsplit(uri)
        if (scheme, host) not in self._stores:
            self._stores[scheme, host] = fs.FileSystem.from_uri(
                to_arrow_uri(f"{scheme}://{host}/")
            )
        filesystem, root = self._stores[scheme, host]
        return filesystem.open_input_file(root.rstrip("/") + unquote(path))
