"""Compare byte-range XML reads with a full-document parse. All files, including the corrupt ones, are synthetic."""

import io
from random import Random
from xml.etree import ElementTree

import pytest

from partsdock.sources import xml_records
from partsdock.sources.xml_records import get_local_name, read_records

DECOYS = (
    "<!-- <Product><Id>comment</Id></Product> -->",
    "<![CDATA[<Product><Id>cdata</Id></Product>]]>",
    "<?note <Product>?>",
    "<Catalog><Product><Id>nested</Id></Product></Catalog>",
    "<Products/>",
    '<other:Product xmlns:other="urn:other"><Id>prefixed</Id></other:Product>',
    "<Product/>",
)


class ByteCountingStream(io.BytesIO):
    bytes_read = 0

    def read(self, size: int = -1) -> bytes:
        content = super().read(size)
        self.bytes_read += len(content)
        return content


def product(number: int) -> str:
    return f'<Product\nrank="{number}"><Id>é&brand;{number}</Id><ProductStatus>Active</ProductStatus></Product>'


def build_catalog_xml(body: str, encoding: str = "utf-8") -> bytes:
    declared_encoding, bom = (
        ("UTF-16", "\N{BYTE ORDER MARK}") if "16" in encoding else (encoding, "")
    )
    prolog = f'{bom}<?xml version="1.0" encoding="{declared_encoding}"?><!DOCTYPE Catalog [<!ENTITY brand "Acme">]>'
    return f'{prolog}<Catalog xmlns="urn:any"><Header/>{body}</Catalog>'.encode(
        encoding
    )


def parse_full_document(content: bytes) -> list[str] | None:
    try:
        root = ElementTree.fromstring(content)
    except ElementTree.ParseError:
        return None
    return [
        "".join(child.itertext())
        for child in root
        if (get_local_name(root), get_local_name(child)) == ("Catalog", "Product")
    ]


def read_range(stream: io.BytesIO, start: int, stop: int | None) -> list[str] | None:
    try:
        return [
            "".join(record.itertext())
            for record in read_records(stream, "Catalog", "Product", start, stop)
        ]
    except ElementTree.ParseError:
        return None


def read_in_ranges(content: bytes, width: int) -> list[str] | None:
    stream, records = io.BytesIO(content), []
    for start in range(0, max(len(content), 1), width):
        if (range_records := read_range(stream, start, start + width)) is None:
            remaining_records = read_range(stream, start, None)
            return None if remaining_records is None else records + remaining_records
        records += range_records
    return records


@pytest.mark.parametrize("encoding", ["utf-8", "iso-8859-1", "utf-16-le", "utf-16-be"])
def test_bytes_read_per_range_are_bounded(encoding):
    content = build_catalog_xml("".join(map(product, range(20_000))), encoding)
    width, records = len(content) // 10 + 1, []
    for start in range(0, len(content), width):
        stream = ByteCountingStream(content)
        records += read_range(stream, start, start + width)
        assert stream.bytes_read < 1.5 * width
    assert records == parse_full_document(content)


@pytest.mark.parametrize("encoding", ["utf-8", "iso-8859-1", "utf-16-le", "utf-16-be"])
def test_range_reads_match_full_parse_with_false_boundaries_and_corruption(
    monkeypatch, encoding
):
    monkeypatch.setattr(xml_records, "_READ_BYTES", 37)
    rng = Random(encoding)
    for _ in range(150):
        fragments = (
            rng.choice(DECOYS) if rng.random() < 0.3 else product(n)
            for n in range(rng.randrange(9))
        )
        content = build_catalog_xml("".join(fragments), encoding) + rng.choice(
            ["", *DECOYS[:3:2]]
        ).encode(encoding)
        offset = rng.randrange(len(content) // 2, len(content))
        for variant in (
            content,
            content[:offset],
            content[:offset] + content[offset + 2 :],
            content + content[offset:],
        ):
            assert read_in_ranges(
                variant, rng.randrange(5, 300)
            ) == parse_full_document(variant)


def test_first_range_reads_entire_file_when_header_exceeds_limit(monkeypatch):
    monkeypatch.setattr(xml_records, "HEAD_BYTES", 50)
    stream = io.BytesIO(build_catalog_xml(product(1) + product(2)))
    assert read_range(stream, 0, 10) == ["éAcme1Active", "éAcme2Active"]
    assert read_range(stream, 10, None) == []


@pytest.mark.parametrize(
    "content",
    [b"", b"<Catalog/>", b"<Other><Product/><Product/></Other>", b"no markup"],
)
def test_files_without_records(content):
    assert read_in_ranges(content, 4) == parse_full_document(content)
