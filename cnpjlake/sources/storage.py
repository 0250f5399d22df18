"""Small metadata files on shared storage (commit logs), through Arrow's filesystem layer so the
same code works for local paths, ``file://``, HDFS and object stores."""

from __future__ import annotations

import json

from pyarrow import fs as pafs

from cnpjlake.executor_code import ship_by_value
from cnpjlake.workspace import local_path


def filesystem(root: str) -> tuple[pafs.FileSystem, str]:
    if "://" not in root or root.startswith("file:"):
        return pafs.LocalFileSystem(), local_path(root)
    return pafs.FileSystem.from_uri(root)


def exists(path: str) -> bool:
    fs, p = filesystem(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def list_folders(path: str) -> list[str]:
    """The names of the folders in a folder."""
    fs, p = filesystem(path)
    return [info.base_name for info in fs.get_file_info(pafs.FileSelector(p)) if info.type == pafs.FileType.Directory]


def delete_folder(path: str) -> None:
    """Delete a folder that the caller wrote itself."""
    fs, p = filesystem(path)
    fs.delete_dir(p)


def write_json(path: str, payload: dict) -> None:
    """Write ``payload`` to ``path`` via a temporary name and a rename."""
    fs, p = filesystem(path)
    fs.create_dir(p.rsplit("/", 1)[0], recursive=True)
    temporary = p + ".tmp"
    with fs.open_output_stream(temporary) as out:
        out.write(json.dumps(payload, sort_keys=True).encode("utf-8"))
    fs.move(temporary, p)


def read_json(path: str) -> dict:
    fs, p = filesystem(path)
    with fs.open_input_stream(p) as f:
        return json.loads(f.read().decode("utf-8"))


def list_json(folder: str) -> list[dict]:
    fs, p = filesystem(folder)
    if fs.get_file_info(p).type == pafs.FileType.NotFound:
        return []
    infos = fs.get_file_info(pafs.FileSelector(p, recursive=False))
    out = []
    for info in infos:
        if info.is_file and info.path.endswith(".json"):
            with fs.open_input_stream(info.path) as f:
                out.append(json.loads(f.read().decode("utf-8")))
    return out


ship_by_value(__name__)
