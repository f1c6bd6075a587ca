"""Tests for media archive extraction and reconciliation. All archives, including malicious ones, are synthetic."""

import io
import warnings
import zipfile
from random import Random

import pytest

from partsdock.jobs import media
from partsdock.sources.lake import Lake
from tests.support import (
    bag,
    read_lake_files,
    lake_objects,
    read_rows,
    sha256,
    stored,
    write_tables,
)

JPEG = b"\xff\xd8\xffpixels"
PNG = b"\x89PNG\r\n\x1a\n"
PDF = b"%PDF-1.7"


def build_zip(*entries: tuple[str, bytes], method: int = zipfile.ZIP_STORED) -> bytes:
    stream = io.BytesIO()
    with zipfile.ZipFile(stream, "w", method) as zip_file, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in entries:
            zip_file.writestr(name, content)
    return stream.getvalue()


def set_encrypted_flag(archive: bytes) -> bytes:
    flags_offset = archive.rindex(b"PK\x01\x02") + 8
    return archive[:flags_offset] + b"\x01" + archive[flags_offset + 1 :]


def place(name: str, vendor: str = "Acme") -> str:
    return f"bronze/raw/vendor={vendor}/assets/{name}"


@pytest.fixture(params=["table", "folder"])
def given(request, spark, tmp_path):
    """Return a factory for a job's first four arguments, with archives read from a table or a lake folder."""

    def make_job_args(archives: dict[str, bytes], **tables):
        source = write_tables(
            tmp_path / "in", media_archives=lake_objects(archives), **tables
        )
        Lake(spark, tmp_path / "lake").put(
            spark.read.parquet(f"{source}/media_archives.parquet")
        )
        return (
            spark,
            source,
            tmp_path / "out",
            tmp_path / "lake" if request.param == "folder" else None,
        )

    return make_job_args


def read_library_files(output) -> dict[str, bytes]:
    return {
        path: content
        for path, content in read_lake_files(output).items()
        if path.startswith("library/")
    }


def test_extracted_files_are_indexed_and_deduplicated_per_vendor(
    given, published, tmp_path
):
    entries = [
        ("photos/", b"", None),
        ("photos/é.png", JPEG, "JPEG"),
        ("../../outside.jpg", JPEG, "JPEG"),
        ("windows\\", b"no file", None),
        (f"{tmp_path}/absolute", PNG, "PNG"),
        ("twice", b"GIF87a", "GIF"),
        ("twice", b"RIFF\n\0\0\0WEBP", "WEBP"),
        (".empty", b"", "other"),
        ("GIF88a.gif", b"GIF88a", "other"),
        ("inner.zip", build_zip(("a.pdf", PDF)), "other"),
    ]
    special_char_vendor = "é *:%" * 9
    archives = {
        place("all.zip"): build_zip(
            *(entry[:2] for entry in entries), method=zipfile.ZIP_DEFLATED
        ),
        place("sub/.hidden"): build_zip(("cafX", PDF), ("copy", JPEG)).replace(
            b"cafX", b"caf\x82"
        ),
        place("a.zip", special_char_vendor): build_zip(("copy", JPEG)),
        "bronze/raw/vendor=Acme/product/elsewhere.zip": build_zip(("a", b"a")),
    }
    job_args = given(archives)
    before = read_lake_files(tmp_path)
    expected = [
        (place("all.zip"), entry_no, "Acme", *entry)
        for entry_no, entry in enumerate(entries, 1)
        if entry[2]
    ] + [
        (place("sub/.hidden"), 1, "Acme", "café", PDF, "PDF"),
        (place("sub/.hidden"), 2, "Acme", "copy", JPEG, "JPEG"),
        (
            place("a.zip", special_char_vendor),
            1,
            special_char_vendor,
            "copy",
            JPEG,
            "JPEG",
        ),
    ]
    assert bag(media.unpack_media_archives(*job_args)) == bag(
        (
            path,
            entry_no,
            vendor,
            "unpacked",
            name,
            len(content),
            sha256(content),
            file_type,
        )
        for path, entry_no, vendor, name, content, file_type in expected
    )

    library = read_library_files(tmp_path / "out")
    index = published(tmp_path / "out", "index").collect()
    assert {row.stored_path: row.sha256 for row in index} == {
        path: sha256(file) for path, file in library.items()
    }
    assert (
        len(library)
        == len({(row.vendor, row.sha256) for row in index})
        == len(expected) - 2
    )
    assert {
        path: file
        for path, file in read_lake_files(tmp_path).items()
        if not path.startswith("out/")
    } == before


def test_damaged_archives_are_quarantined_with_reason_and_not_extracted(
    given, published, tmp_path
):
    valid_zip = build_zip(("sound.pdf", PDF), ("last.jpg", JPEG))
    damaged = {
        place("empty"): (b"", "no_zip_directory", None),
        place("foreign"): (JPEG * 9, "no_zip_directory", None),
        place("cut off"): (valid_zip[:-10], "no_zip_directory", None),
        place("headless"): (valid_zip[10:], "corrupt_file", "sound.pdf"),
        place("altered"): (
            valid_zip.replace(b"pixels", b"pixelz"),
            "corrupt_file",
            "last.jpg",
        ),
        place("secret"): (set_encrypted_flag(valid_zip), "encrypted", "last.jpg"),
        place("exotic"): (
            build_zip(("a", PDF), method=zipfile.ZIP_BZIP2),
            "unknown_compression",
            "a",
        ),
    }
    empty = {
        place("no entries"): build_zip(),
        place("only folders"): build_zip(("a/", b"")),
    }
    report_df = media.unpack_media_archives(
        *given({path: case[0] for path, case in damaged.items()} | empty)
    )
    assert bag(report_df) == bag(
        (path, 0, "Acme", "no_files" if path in empty else "damaged", *[None] * 4)
        for path in damaged | empty
    )
    assert bag(published(tmp_path / "out", "quarantine")) == bag(
        (path, "Acme", *case[1:]) for path, case in damaged.items()
    )
    assert read_library_files(tmp_path / "out") == {}


def test_large_archive_is_split_across_tasks_and_rerun_writes_only_missing_files(
    given, tmp_path, monkeypatch
):
    monkeypatch.setattr(media, "PIECE_BYTES", 5000)
    contents = [PDF + Random(seed).randbytes(900) for seed in range(100)] + [
        JPEG + bytes(3 << 20)
    ]
    large_zip = build_zip(
        *((str(i), content) for i, content in enumerate(contents)),
        method=zipfile.ZIP_DEFLATED,
    )
    job_args = given(
        {
            place("large"): large_zip,
            place("one flaw", "Other"): large_zip.replace(contents[70][-9:], bytes(9)),
        }
    )
    index = bag(media.unpack_media_archives(*job_args))
    library = read_library_files(tmp_path / "out")
    assert sorted(library.values()) == sorted(contents)
    assert sorted(row[1] for row in index.elements()) == list(range(len(contents) + 1))

    deleted_file, *remaining_files = (tmp_path / "out" / path for path in library)
    original_mtimes = [file.stat().st_mtime_ns for file in remaining_files]
    deleted_file.unlink()
    assert (
        bag(media.unpack_media_archives(*job_args)),
        read_library_files(tmp_path / "out"),
    ) == (index, library)
    assert [file.stat().st_mtime_ns for file in remaining_files] == original_mtimes


def test_sample_archive_index_matches_sequential_extraction(spark, sample_data):
    source, expected = str(sample_data / "sf0.1"), []
    for row in read_rows(source, "media_archives"):
        if row["object_path"].split("/")[:4:3] == ["bronze", "assets"]:
            try:
                archive = zipfile.ZipFile(io.BytesIO(row["file_bytes"]))
                files = [
                    (entry_no, "unpacked", entry.filename, sha256(archive.read(entry)))
                    for entry_no, entry in enumerate(archive.infolist(), 1)
                    if not entry.filename.endswith(("/", "\\"))
                ]
            except Exception:
                files = [(0, "damaged", None, None)]
            expected += [
                (row["object_path"], *file)
                for file in files or [(0, "no_files", None, None)]
            ]
    assert {row[2] for row in expected} == {"unpacked", "damaged", "no_files"}
    index_df = media.unpack_media_archives(spark, source)
    assert bag(
        index_df.select("archive_path", "entry_no", "status", "entry_name", "sha256")
    ) == bag(expected)


def test_media_references_are_reconciled_against_valid_archives(given):
    def make_asset_row(submission_id: int, sku: str, *cells: str, **overrides) -> dict:
        return stored(
            submission_id,
            sku=sku,
            sheet="Digital_Assets",
            cells=list(cells),
            **overrides,
        )

    valid_path = place("img.zip")
    corrupt_path = place("data.zip")
    truncated_path = place(".keep", "Other")
    archives = {
        valid_path: build_zip(
            *(
                (name, JPEG)
                for name in ("photos/", "photos\\A.JPG", "old.jpg", "gone.jpg")
            )
        ),
        corrupt_path: build_zip(("b.jpg", JPEG)).replace(b"pixels", b"pixelz"),
        truncated_path: build_zip(("a.jpg", JPEG))[:-10],
    }
    details = [
        make_asset_row(1, "a", "A", "MainImage", "old.jpg"),
        *[make_asset_row(2, "a", "M", "MainImage", " a.jpg")] * 2,
        make_asset_row(2, "a", "D", "Logo", "gone.jpg", pos=1),
        make_asset_row(3, "b", "A", "MainImage", "b.jpg"),
        make_asset_row(4, "a", "A", "MainImage", "a.jpg", vendor="Other"),
        make_asset_row(5, "c", "A", "MainImage"),
    ]
    job_args = given(
        archives,
        stored_details=details,
        lake_objects=lake_objects({valid_path: b"replaced"}),
    )
    assert bag(media.reconcile_media_files(*job_args)) == bag(
        [
            ("Acme", "missing_media", "b", "b.jpg", None),
            ("Other", "missing_media", "a", "a.jpg", None),
            ("Acme", "unreferenced_file", None, "old.jpg", valid_path),
            ("Acme", "unreferenced_file", None, "gone.jpg", valid_path),
            ("Acme", "damaged_archive", None, None, corrupt_path),
            ("Other", "damaged_archive", None, None, truncated_path),
        ]
    )
