"""Resolve a storage root (a plain path or a URI) to a filesystem for task-side file access.

Used by the steps that must place one object at an exact key (saved reports,
stand-in files) or list objects with their sizes, which Spark's writers and
file sources do not do. Each task opens its own filesystem handle.
"""

from __future__ import annotations

import re

_SCHEME = re.compile(r"^([a-zA-Z][a-zA-Z0-9+.-]*):(.*)$")


def resolve(root: str):
    """``(filesystem, base_path)`` for ``root``: local paths, ``file:`` URIs and any URI pyarrow knows."""
    import pyarrow.fs as pafs

    m = _SCHEME.match(root)
    if not m or len(m.group(1)) == 1:
        return pafs.LocalFileSystem(), root.rstrip("/") or "/"
    scheme, rest = m.groups()
    if scheme == "file":
        return pafs.LocalFileSystem(), ("/" + rest.lstrip("/")).rstrip("/") or "/"
    fs, base = pafs.FileSystem.from_uri(root)
    return fs, base.rstrip("/")
