"""Read records from an XML file or one split (byte range) of it, so tasks can read a large file in parallel.

Records are the direct children of the root with a given name. A record belongs to the split in which its start tag
begins. The reader locates that tag with a byte search and parses the split as a standalone document: the file header
(which declares the encoding, entities and namespaces), then the records, then the root's end tag.

The byte search can also match inside a comment, in CDATA or deeper in the tree. A split that ends at such a false
boundary is never well-formed. All splits before a file's first failing split are therefore correct, and rereading from
the start of that split to the end of the file distinguishes a false boundary from real corruption. Spark's built-in
XML source has no such guarantee: it accepts records at any depth and doesn't check that the whole file is well-formed.
"""

import os
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import chain
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree
from xml.parsers import expat

# If the first record starts beyond this offset, the split at offset 0 reads the entire file.
HEAD_BYTES = 1 << 20

_READ_BYTES = 16 << 10
_CODECS = ("utf-8", "utf-16-le", "utf-16-be")


class _XmlEnvelope(NamedTuple):
    """The bytes before a file's first record, the possible record start tag prefixes, and the root's end tag."""

    head: bytes
    openings: tuple[bytes, ...]
    closing: bytes


def get_local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _read_chunks(stream: BinaryIO, start: int, stop: int) -> Iterator[bytes]:
    stream.seek(start)
    for offset in range(start, stop, _READ_BYTES):
        yield stream.read(min(_READ_BYTES, stop - offset))


def _read_envelope(stream: BinaryIO, size: int, record_tag: str) -> _XmlEnvelope | None:
    parser = expat.ParserCreate()
    open_tags = []
    matches = []

    def handle_start_element(tag: str, _: dict) -> None:
        if len(open_tags) == 1 and tag.rpartition(":")[2] == record_tag:
            matches.append((open_tags[0], tag, parser.CurrentByteIndex))
        open_tags.append(tag)

    parser.StartElementHandler, parser.EndElementHandler = (
        handle_start_element,
        lambda _: open_tags.pop(),
    )
    buffer = bytearray()
    with suppress(expat.ExpatError, LookupError, ValueError):
        for chunk in _read_chunks(stream, 0, min(size, HEAD_BYTES)):
            buffer += chunk
            parser.Parse(chunk)
            if matches:
                break
    if matches:
        root_tag, tag, offset = matches[0]
        for codec in _CODECS:
            tag_prefixes = tuple(
                f"<{tag}{delimiter}".encode(codec) for delimiter in ">/ \t\r\n"
            )
            if buffer.startswith(tag_prefixes, offset):
                return _XmlEnvelope(
                    bytes(buffer[:offset]), tag_prefixes, f"</{root_tag}>".encode(codec)
                )
    return None


def _find_next_start_tag(
    stream: BinaryIO, envelope: _XmlEnvelope, start: int, stop: int
) -> int:
    """Return the offset of the first candidate record start tag in [`start`, `stop`), or `stop` if there is none."""
    pattern = re.compile(b"|".join(map(re.escape, envelope.openings)))
    overlap = len(envelope.openings[0]) - 1
    window, end = b"", max(start, len(envelope.head))
    for chunk in _read_chunks(stream, end, stop + overlap):
        window = window[-overlap:] + chunk
        end = end + len(chunk)
        if match := pattern.search(window):
            return end - len(window) + match.start()
    return stop


def _build_split_document(
    stream: BinaryIO, record_tag: str, start: int, stop: int | None
) -> Iterable[bytes] | None:
    """Return the byte chunks of a standalone document with the split's records, or None if there is nothing to read."""
    size = stream.seek(0, os.SEEK_END)
    stop = size if stop is None else min(stop, size)
    if (start, stop) == (0, size) or not (
        envelope := _read_envelope(stream, size, record_tag)
    ):
        return None if start else _read_chunks(stream, 0, size)
    aligned_start = _find_next_start_tag(stream, envelope, start, stop) if start else 0
    if aligned_start == stop:
        return None
    aligned_stop = _find_next_start_tag(stream, envelope, stop, size)
    header = envelope.head if start else b""
    footer = envelope.closing if aligned_stop < size else b""
    return chain([header], _read_chunks(stream, aligned_start, aligned_stop), [footer])


def _iter_parse_events(
    document: Iterable[bytes],
) -> Iterator[tuple[str, ElementTree.Element]]:
    parser = ElementTree.XMLPullParser(("start", "end"))
    for chunk in document:
        parser.feed(chunk)
        yield from parser.read_events()
    parser.close()
    yield from parser.read_events()


def read_records(
    stream: BinaryIO,
    root_tag: str,
    record_tag: str,
    start: int = 0,
    stop: int | None = None,
) -> Iterator[ElementTree.Element]:
    """Stream the `record_tag` children of `root_tag` that start in the split, one at a time, ignoring namespaces.

    Yields nothing if the root tag differs. Raises if the split is malformed, possibly after yielding some records.
    """
    if (document := _build_split_document(stream, record_tag, start, stop)) is None:
        return
    events, depth = _iter_parse_events(document), 0
    _, root_element = next(events)
    for event, element in events:
        depth += 1 if event == "start" else -1
        if depth == 0:
            if (get_local_name(root_element), get_local_name(element)) == (
                root_tag,
                record_tag,
            ):
                yield element
            root_element.remove(element)
