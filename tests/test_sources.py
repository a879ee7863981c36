"""Tests for input tables, settings and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.helpers import make_df
from tests.schemes import empty_scheme, parameters
from tillsweep.errors import InputError, SettingError
from tillsweep.sources import schemas
from tillsweep.sources.files import FileSystem
from tillsweep.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    scratch_scope,
    get_checkpoint_dir,
)
from tillsweep.sources.settings import Settings, read_minimum_cents, read_payer
from tillsweep.sources.tables import read_table


def make_settings(spark, rows) -> Settings:
    return Settings(make_df(spark, schemas.PARAMETERS, rows))


def test_read_table_enforces_declared_schema(spark, tmp_path):
    path = str(tmp_path / "table")
    make_df(spark, {"extra": "string", "id": "int"}, [("x", 1)]).write.parquet(path)
    assert read_table(spark, path, {"id": "bigint"}).dtypes == [("id", "bigint")]
    with pytest.raises(InputError, match="lacks column card_id"):
        read_table(spark, path, {"id": "bigint", "card_id": "string"})
    with pytest.raises(InputError, match="is int, not string"):
        read_table(spark, path, {"id": "string"})
    with pytest.raises(InputError, match="cannot read"):
        read_table(spark, f"{path}-missing", {"id": "bigint"})


def test_settings_are_case_sensitive_and_allow_identical_duplicates(spark):
    wrong_case_rows = [
        ("VARIABLE", "GST", "1", None, "y"),
        ("VARIABLE", "gst", "2", None, "Y"),
    ]
    assert (
        make_settings(spark, parameters() * 2 + wrong_case_rows).value("GST")
        == "00000000"
    )


def test_error_names_missing_or_conflicting_setting(spark):
    rows = [*parameters(TRACE=None), ("VARIABLE", "GST", "1", None, "Y")]
    settings = make_settings(spark, rows)
    with pytest.raises(SettingError, match="TRACE has no active value"):
        settings.value("TRACE")
    with pytest.raises(SettingError, match="GST has conflicting"):
        settings.value("GST")


def test_output_folder_must_be_inside_root(spark):
    assert make_settings(spark, parameters()).output_folder("root") == "root/out"
    with pytest.raises(SettingError, match="OUTPUT_DIRECTORY has no active value"):
        make_settings(spark, []).output_folder("root")
    traversal_settings = make_settings(
        spark, [("DIRECTORY", "OUTPUT_DIRECTORY", "../x", None, "Y")]
    )
    with pytest.raises(SettingError, match="leads out"):
        traversal_settings.output_folder("root")


@pytest.mark.parametrize(
    ("org_id", "problem"),
    [("2", "no_bsb"), ("3", "0 organisations"), ("one", "not an organisation")],
)
def test_rejects_invalid_payer(spark, org_id, problem):
    organisations_df = make_df(
        spark, schemas.ORGANISATIONS, empty_scheme()["organisations"]
    )
    with pytest.raises(SettingError, match=problem):
        read_payer(organisations_df, make_settings(spark, parameters(ORGID=org_id)))


@pytest.mark.parametrize(
    "row",
    [
        ("dmin", "5"),
        ("DMIN", None),
        ("DMIN", "south"),
        ("DMIN", "0.125"),
        ("DMIN", "-1"),
    ],
)
def test_rejects_invalid_minimum(spark, row):
    with pytest.raises(SettingError, match="DMIN"):
        read_minimum_cents(make_df(spark, schemas.REFERENCE_VALUES, [row]))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = urlparse(get_checkpoint_dir(spark)).path
    files = materialize(spark.range(5)).inputFiles()
    assert files
    assert all(
        Path(urlparse(file).path).is_relative_to(checkpoint_dir) for file in files
    )


def test_cluster_requires_configured_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_local_session_creates_and_reuses_default_checkpoint_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    configured_dirs = [None]
    local_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: configured_dirs[-1],
        setCheckpointDir=configured_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=local_context)
    checkpoint_dir = get_checkpoint_dir(session)
    assert Path(checkpoint_dir).parent == tmp_path
    assert get_checkpoint_dir(session) == checkpoint_dir


def test_result_is_readable_after_intermediate_tables_are_deleted(spark):
    fs = FileSystem(spark, get_checkpoint_dir(spark))
    intermediate_files = []

    def build_doubled_df():
        numbers_df = materialize(spark.range(3))
        intermediate_files.extend(numbers_df.inputFiles())
        return numbers_df.selectExpr("2 * id")

    with scratch_scope():
        result_df = materialize_and_clean_up(build_doubled_df)
        assert intermediate_files and not any(map(fs.exists, intermediate_files))
        assert sorted(result_df.collect()) == [(0,), (2,), (4,)]
    assert not any(map(fs.exists, result_df.inputFiles()))
