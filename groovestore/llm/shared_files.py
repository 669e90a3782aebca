"""Plain files in the folder that driver and executors share."""

from __future__ import annotations

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file, given as a URI or an absolute path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def write_file(uri: str, content: bytes) -> None:
    """Write `content` under another name first, so that a repeated or stopped task leaves no half-written file."""
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    draft = f"{path}.{id(content):x}.draft"
    with system.open_output_stream(draft) as f:
        f.write(content)
    system.move(draft, path)
