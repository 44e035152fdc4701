"""Unzip and parse a single archive, the only step with no built-in Spark function.

This module is pickled by value and runs on the executors, so it imports nothing from the package.
It only extracts raw content; Spark handles keys, whitespace, numeric parsing and deduplication.
"""

import codecs
import hashlib
import io
import re
import zipfile
from collections.abc import Iterator
from itertools import chain
from xml.etree import ElementTree

INSTANCE_NAME = "instance.xbrl"
CONTEXT_PARTS = ("identifier", "startDate", "endDate", "instant")

_CHUNK_BYTES = 2**20
_DECLARATION = re.compile(rb"<\?xml[^>]*?encoding\s*=\s*[\"']([\w.-]+)[^>]*>")


class _InstanceCollector:
    """XML parser target that collects only facts and contexts, without building a tree.

    An element's text, up to its first child, is buffered as a list of fragments.
    """

    def __init__(self):
        self._facts, self._contexts = [], []
        self._open_contexts, self._pieces = [], None

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        self._pieces = None
        if not self._open_contexts:
            self._open_contexts.append(())
            return
        name = tag.rpartition("}")[2]
        fragments = []
        enclosing_contexts = self._open_contexts[-1]
        if context_ref := attributes.get("contextRef"):
            self._facts.append((name, context_ref, fragments))
            self._pieces = fragments
        for parts in enclosing_contexts:
            if name in CONTEXT_PARTS and name not in parts:
                parts[name] = self._pieces = fragments
        if name == "context" and attributes.get("id"):
            enclosing_contexts = (*enclosing_contexts, {})
            self._contexts.append((attributes["id"], enclosing_contexts[-1]))
        self._open_contexts.append(enclosing_contexts)

    def data(self, text: str) -> None:
        if self._pieces is not None:
            self._pieces.append(text)

    def end(self, _: str) -> None:
        self._pieces = None
        self._open_contexts.pop()

    def close(self) -> dict:
        return {
            "elements": [
                (name, ref, "".join(fragments) or None)
                for name, ref, fragments in self._facts
            ],
            "contexts": [
                (
                    id_,
                    *(
                        "".join(parts[name]) if name in parts else None
                        for name in CONTEXT_PARTS
                    ),
                )
                for id_, parts in self._contexts
            ],
        }


def _needs_decoding(declaration: bytes) -> bool:
    """Check for an encoding the parser cannot decode: multi-byte, other than UTF-8 or UTF-16."""
    try:
        ElementTree.fromstring(declaration + b"<probe/>")
    except ValueError:
        return True
    return False


def _parse(chunks: Iterator[bytes]) -> dict:
    first_chunk = next(chunks, b"")
    declaration = _DECLARATION.match(first_chunk)
    chunks = chain([first_chunk], chunks)
    if declaration and _needs_decoding(declaration.group()):
        chunks = codecs.iterdecode(chunks, declaration.group(1).decode())
    parser = ElementTree.XMLParser(target=_InstanceCollector())
    for chunk in chunks:
        parser.feed(chunk)
    return parser.close()


class _MemberReader:
    """Chunked reader for a ZIP member. A read failure stops iteration and is stored in `error`."""

    def __init__(self, member: io.BufferedIOBase):
        self._member = member
        self.size = 0
        self.digest = hashlib.sha256()
        self.error = None

    def __iter__(self) -> Iterator[bytes]:
        try:
            while chunk := self._member.read(_CHUNK_BYTES):
                self.size += len(chunk)
                self.digest.update(chunk)
                yield chunk
        except Exception as error:
            self.error = error


def _failure(status: str, error: Exception) -> dict:
    if isinstance(error, MemoryError):
        raise error
    return {"status": status, "error": f"{type(error).__name__}: {error!a}"}


def _read_instance(member: io.BufferedIOBase, wanted: frozenset[str]) -> dict:
    """Parse the member as it unpacks, and read it to its end: a wrong checksum counts first."""
    reader, result = _MemberReader(member), {}
    chunks = iter(reader)
    if not wanted.isdisjoint({"status", "error", "elements", "contexts"}):
        try:
            result = _parse(chunks) | {"status": "ok"}
        except Exception as error:
            result = _failure("bad_xml", error)
    for _ in chunks:
        pass
    if reader.error:
        raise reader.error
    return result | {
        "file_size": reader.size,
        "content_sha256": reader.digest.hexdigest(),
    }


def read_archive(
    content: bytes | None, wanted: frozenset[str], root_only: bool
) -> dict:
    """Read one archive and return the `wanted` fields, or `status` and `error` on failure.

    Corrupt archives and documents can make the decoders raise almost any exception. These are
    recorded in the file's status rather than failing the job; only `MemoryError` is re-raised.
    """
    if content is None:
        return {"status": "bad_zip", "error": "the file could not be read"}
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = archive.infolist()
            names = (
                m.filename if root_only else m.filename.rpartition("/")[2]
                for m in members
            )
            matches = [
                m for m, name in zip(members, names) if name.lower() == INSTANCE_NAME
            ]
            if not matches:
                return {
                    "status": "member_missing",
                    "error": f"no member is named {INSTANCE_NAME}",
                }
            with archive.open(matches[0]) as member:
                result = _read_instance(member, wanted)
    except Exception as error:
        return _failure("bad_zip", error)
    counts = {"n_members": len(members), "n_matches": len(matches)}
    return result | counts | {"member_name": matches[0].filename}
