from datetime import date

from partsdock import cli
from partsdock.sources.store import Store
from tests.support import read_lake_files, upload, write_tables


def test_cli_runs_streaming_job(spark, tmp_path):
    source = write_tables(tmp_path, feed_uploads=[upload(1)])
    options = [
        "--lake",
        f"{tmp_path}/lake",
        "--checkpoint",
        f"{tmp_path}/progress",
        "--max-files",
        "5",
    ]
    cli.main(["stream-uploads", source, f"{tmp_path}/out", *options])
    assert Store(spark, tmp_path / "out")["outcomes"].first().outcome == "landed"
    assert len(read_lake_files(tmp_path / "lake")) == 4
    assert (tmp_path / "progress" / "offsets").is_dir()


def test_options_are_parsed_as_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert not parse(["sync-assets", "in", "out"]).apply
    assert parse(["sync-assets", "in", "out", "--lake", "lake", "--apply"]).apply
    assert parse(["export-catalog", "in", "out", "--formats", "csv"]).formats == ["csv"]
    args = parse(
        ["purge-planned", "lake", "cleanup", "retention", "out", "--syncs", "sync"]
    )
    assert (args.plans, args.output, args.syncs, args.apply) == (
        ["cleanup", "retention"],
        "out",
        ["sync"],
        False,
    )
    assert parse(
        ["suggest-hazmat-flag", "in", "out", "--cutoff", "2025-08-01"]
    ).cutoff == date(2025, 8, 1)


def test_report_is_published_under_job_name(spark, tmp_path, published):
    cli.main(
        [
            "route-uploads",
            write_tables(tmp_path, feed_uploads=[upload(1)]),
            f"{tmp_path}/out",
        ]
    )
    assert published(tmp_path / "out", "route_uploads").collect() == [
        (1, "opticat", None)
    ]
