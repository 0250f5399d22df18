"""Downloads that go on inside a file: what has landed of it is kept, and only the rest is fetched.

The bytes of an unfinished download lie in segments below a folder of their own, named after the place
of their first byte and filed by the version of the file they belong to (its entity tag or time of
change). The next attempt asks the publisher for the bytes after them, on condition that the version is
still the same; another version begins anew, so two releases never mix. Storage without appending can
hold segments too, and a lost executor costs no more than the segment it was writing.

A file appears at its place only when it is whole. Segments that an earlier run left are joined but not
deleted; segments of this run are.
"""

from __future__ import annotations

import hashlib
import re
import urllib.error
import urllib.request
import uuid
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyarrow import fs as pafs

from cnpjlake.executor_code import ship_by_value

ship_by_value(__name__)

WEB = ("http", "https")
SEGMENT_BYTES = 256 << 20
# Begins the folder names of downloads whose publisher tells no version.
_UNVERSIONED = "unversioned-"
_CHUNK = 1 << 20


class Copied(NamedTuple):
    """A finished file: its size, how much of it had landed before, and its SHA-256 in hexadecimal."""

    n_bytes: int
    n_kept: int
    sha256: str


class Segment(NamedTuple):
    path: str
    start: int
    size: int


def open_url(url: str, timeout: float, schemes: tuple[str, ...] = WEB, headers: dict[str, str] | None = None):
    """Open a URL of an allowed scheme; a page must not make executors read their own files."""
    if url.split(":", 1)[0].lower() not in schemes:
        raise ValueError(f"only {', '.join(schemes)} URLs are fetched")
    return urllib.request.urlopen(urllib.request.Request(url, headers=headers) if headers else url, timeout=timeout)


def version_of(headers) -> str | None:
    """What tells a file's versions apart: its entity tag unless that is a weak one, else its time of change."""
    tag = headers.get("ETag")
    return tag if tag and not tag.startswith("W/") else headers.get("Last-Modified")


class Unfinished:
    """The segments of one file's download, by version."""

    def __init__(self, filesystem: pafs.FileSystem, folder: str) -> None:
        self.filesystem, self.folder = filesystem, folder

    def _files(self) -> list[pafs.FileInfo]:
        found = self.filesystem.get_file_info(pafs.FileSelector(self.folder, allow_not_found=True, recursive=True))
        return [info for info in found if info.is_file]

    def _folder(self, version: str) -> str:
        return f"{self.folder}/{quote(version, safe='')}"

    def newest_version(self) -> str | None:
        """The version that was written to last."""
        known = [info for info in self._files() if not info.path.rsplit("/", 2)[1].startswith(_UNVERSIONED)]
        newest = max(known, key=lambda info: (info.mtime_ns or 0, info.path), default=None)
        return newest and unquote(newest.path.rsplit("/", 2)[1])

    def segments(self, version: str) -> list[Segment]:
        """The segments that follow on one another from the first byte on."""
        at_start: dict[int, Segment] = {}
        for info in self._files():
            if info.path.rsplit("/", 2)[1] == quote(version, safe=""):
                segment = Segment(info.path, int(info.base_name.split("-")[0]), info.size)
                at_start[segment.start] = max(segment, at_start.get(segment.start, segment), key=lambda s: s.size)
        chain, at = [], 0
        while at in at_start and at_start[at].size:
            chain.append(at_start[at])
            at += chain[-1].size
        return chain

    def new_segment(self, version: str | None, start: int) -> str:
        """The path for a new segment. Without a version it can be finished but never resumed."""
        folder = self._folder(version or _UNVERSIONED + uuid.uuid4().hex)
        self.filesystem.create_dir(folder, recursive=True)
        return f"{folder}/{start:020d}-{uuid.uuid4().hex}"


def _open_after(url: str, landed: int, version: str | None, timeout: float, schemes: tuple[str, ...]):
    """``(response, first, total)``: the file from byte ``first`` on, which is ``landed`` if its version is still the same.

    ``response`` is None where nothing is left to fetch.
    """
    if not landed:
        response = open_url(url, timeout, schemes)
    else:
        try:
            response = open_url(url, timeout, schemes, {"Range": f"bytes={landed}-", "If-Range": version})
        except urllib.error.HTTPError as error:
            # The condition held, but there is nothing behind the landed bytes.
            if error.code == 416 and (error.headers.get("Content-Range") or "").strip() == f"bytes */{landed}":
                return None, landed, landed
            if error.code != 416:
                raise
            response = open_url(url, timeout, schemes)
    served = re.match(r"bytes (\d+)-\d+/(\d+)", response.headers.get("Content-Range") or "")
    if served and getattr(response, "status", None) == 206:
        if int(served[1]) != landed:
            raise ValueError(f"bytes from {served[1]} on came instead of those from {landed}")
        return response, landed, int(served[2])
    announced = response.headers.get("Content-Length")
    total = None if announced is None else int(announced)
    if landed and url.lower().startswith("file:") and version_of(response.headers) == version and landed <= (total or 0):
        response.seek(landed)
        return response, landed, total
    return response, 0, total


def copy_url(url: str, filesystem: pafs.FileSystem, target: str, unfinished: str, timeout: float, schemes: tuple[str, ...] = WEB) -> Copied:
    """Bring the file at ``url`` to ``target``, going on from what has landed of it below ``unfinished``.

    A body shorter or longer than announced is an error, worth another try, which goes on from there.
    """
    store = Unfinished(filesystem, unfinished)
    version = store.newest_version()
    kept = store.segments(version) if version else []
    landed = sum(segment.size for segment in kept)
    response, at, total = _open_after(url, landed, version, timeout, schemes)
    kept, written, digest = kept if at else [], [], hashlib.sha256()
    for segment in kept:
        for chunk in _chunks(filesystem, segment):
            digest.update(chunk)
    n_kept = at
    if response is not None:
        with response:
            version, chunk = version_of(response.headers), response.read(_CHUNK)
            while chunk:
                segment = Segment(store.new_segment(version, at), at, SEGMENT_BYTES)
                written.append(segment)
                with filesystem.open_output_stream(segment.path) as out:
                    while chunk and at < segment.start + SEGMENT_BYTES:
                        out.write(chunk)
                        digest.update(chunk)
                        at += len(chunk)
                        chunk = response.read(_CHUNK)
                written[-1] = segment._replace(size=at - segment.start)
    if total is not None and total != at:
        if at > total:
            _delete(filesystem, written)
        raise TimeoutError(f"{at} of {total} bytes arrived")
    _place(filesystem, kept, written, target)
    return Copied(at, n_kept, digest.hexdigest())


def _chunks(filesystem: pafs.FileSystem, segment: Segment):
    """The segment's bytes; no more than were counted, should another task still be writing to it."""
    left = segment.size
    with filesystem.open_input_stream(segment.path) as source:
        while left and (chunk := source.read(min(left, _CHUNK))):
            left -= len(chunk)
            yield chunk
    if left:
        raise TimeoutError(f"{segment.path} has lost {left} bytes")


def _delete(filesystem: pafs.FileSystem, written: list[Segment]) -> None:
    for segment in written:
        filesystem.delete_file(segment.path)


def _place(filesystem: pafs.FileSystem, kept: list[Segment], written: list[Segment], target: str) -> None:
    """Put the segments together at ``target``; a single new one is moved there."""
    filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
    if not kept and len(written) == 1:
        filesystem.move(written[0].path, target)
        return
    temporary = f"{target}.part-{uuid.uuid4().hex}"
    try:
        with filesystem.open_output_stream(temporary) as out:
            for segment in [*kept, *written]:
                for chunk in _chunks(filesystem, segment):
                    out.write(chunk)
        filesystem.move(temporary, target)
    except BaseException:
        if filesystem.get_file_info(temporary).type != pafs.FileType.NotFound:
            filesystem.delete_file(temporary)
        raise
    _delete(filesystem, written)
