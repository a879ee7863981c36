"""Round-trip tests for publishing and reading text documents."""

import pytest
from pyspark.sql.functions import col, current_date, raise_error, when

from tests.helpers import (
    configured,
    make_df,
    read_lines,
    collect_rows,
    list_visible_files,
)
from tillsweep.errors import SettingError
from tillsweep.sources.documents import (
    MULTIPART,
    SINGLE_FILE,
    OutputLayout,
    build_file_name,
    publish_documents,
    read_documents,
)
from tillsweep.sources.files import FileSystem
from tillsweep.sources.schemas import LINES


def make_document_rows(file_name, lines) -> list[tuple]:
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, 1)]


def test_output_layout_is_independent_of_document_length(spark, tmp_path):
    short_lines = ["", " ", "ß😀 "]
    long_lines = [f"line {n}" for n in range(120)]
    rows = make_document_rows("long.dat", long_lines) + make_document_rows(
        "short.dat", short_lines
    )
    multipart_dir = tmp_path / "a b+c"
    single_file_dir = tmp_path / "files"
    publish_documents(
        make_df(spark, LINES, rows[::-1]),
        str(multipart_dir),
        OutputLayout(part_lines=10),
    )
    publish_documents(
        make_df(spark, LINES, rows[::-1]), str(single_file_dir), SINGLE_FILE
    )

    for name, lines in (("short.dat", short_lines), ("long.dat", long_lines)):
        parts = [
            read_lines(part) for part in sorted(multipart_dir.glob(f"{name}/*/*.txt"))
        ]
        assert parts == [
            lines[start : start + 10] for start in range(0, len(lines), 10)
        ]
        assert (single_file_dir / name).is_file() and read_lines(
            single_file_dir / name
        ) == lines
    for output_dir in (multipart_dir, single_file_dir):
        assert list_visible_files(output_dir) == ["long.dat", "short.dat"]
        assert collect_rows(read_documents(spark, str(output_dir))) == rows


def test_failed_single_file_replace_preserves_previous_version(
    spark, tmp_path, monkeypatch
):
    def fail_replace(*_):
        raise OSError("machine lost")

    publish_documents(
        make_df(spark, LINES, make_document_rows("a.dat", ["old"])),
        str(tmp_path),
        SINGLE_FILE,
    )
    monkeypatch.setattr(FileSystem, "replace", fail_replace)
    with pytest.raises(OSError, match="machine lost"):
        publish_documents(
            make_df(spark, LINES, make_document_rows("a.dat", ["new"])),
            str(tmp_path),
            SINGLE_FILE,
        )
    assert read_lines(tmp_path / "a.dat") == ["old"]


def test_failed_multipart_move_preserves_previous_version(spark, tmp_path, monkeypatch):
    original_move = FileSystem.move

    def fail_move_from_staging(fs, source, target):
        if "_staging" in source:
            raise OSError("rename refused")
        original_move(fs, source, target)

    publish_documents(
        make_df(spark, LINES, make_document_rows("a.dat", ["old"])),
        str(tmp_path),
        MULTIPART,
    )
    monkeypatch.setattr(FileSystem, "move", fail_move_from_staging)
    with pytest.raises(OSError, match="rename refused"):
        publish_documents(
            make_df(spark, LINES, make_document_rows("a.dat", ["new"])),
            str(tmp_path),
            MULTIPART,
        )
    assert collect_rows(read_documents(spark, str(tmp_path))) == [("a.dat", 1, "old")]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [str(n) * (n % 7) for n in range(2000)]
    (tmp_path / "a b+c.dat").write_text("\r\n".join(lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert collect_rows(read_documents(spark, str(tmp_path))) == make_document_rows(
            "a b+c.dat", lines
        )


@pytest.mark.parametrize("shape", [SINGLE_FILE, MULTIPART])
def test_republish_replaces_only_matching_document_and_keeps_superseded_version(
    spark, tmp_path, shape
):
    initial_rows = make_document_rows("a.dat", ["old", "old"]) + make_document_rows(
        "b.dat", ["other"]
    )
    publish_documents(make_df(spark, LINES, initial_rows), str(tmp_path), shape)
    publish_documents(
        make_df(spark, LINES, make_document_rows("a.dat", ["new\nline"])),
        str(tmp_path),
        shape,
    )
    actual = collect_rows(read_documents(spark, str(tmp_path)))
    assert actual == [("a.dat", 1, "new line"), ("b.dat", 1, "other")]
    assert [read_lines(path) for path in tmp_path.glob("_superseded/a.dat*")] == [
        ["old", "old"]
    ]


def test_failed_write_preserves_published_version(spark, tmp_path):
    lines_df = make_df(spark, LINES, make_document_rows("a.dat", ["1", "2"]))
    publish_documents(lines_df, str(tmp_path), SINGLE_FILE)
    failing_col = when(col("line_no") == 1, "x").otherwise(raise_error("stopped"))
    with pytest.raises(Exception, match="stopped"):
        publish_documents(
            lines_df.withColumn("line", failing_col), str(tmp_path), SINGLE_FILE
        )
    assert list_visible_files(tmp_path) == ["a.dat"]
    assert read_lines(tmp_path / "a.dat") == ["1", "2"]


def test_rejects_tag_with_path_traversal(spark):
    with pytest.raises(SettingError):
        build_file_name("DS", current_date(), "../x")
