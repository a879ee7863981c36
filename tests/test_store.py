"""Tests that store commits are atomic and upserts behave like dictionary updates."""

import random

import pytest
from pyspark.sql.functions import col

from tests.helpers import make_df, sort_rows, collect_rows
from tillsweep.errors import StorageError
from tillsweep.sources.store import MAX_FOLDERS, Store, Table

SCHEMA = {"key": "string", "value": "bigint"}
LOG_TABLE = Table("log", SCHEMA)
OTHER_TABLE = Table("other", SCHEMA)
KEYED_TABLE = Table("keyed", SCHEMA, key=("key",))


def test_writes_are_isolated_until_committed_atomically(spark, store_dir):
    writer = Store(spark, store_dir)
    writer.append(LOG_TABLE, make_df(spark, SCHEMA, [("a", 1)]))
    writer.upsert(KEYED_TABLE, make_df(spark, SCHEMA, [("b", 2)]))
    assert collect_rows(writer.read(LOG_TABLE)) == [("a", 1)]
    earlier_reader = Store(spark, store_dir)
    writer.commit()
    reader = Store(spark, store_dir)
    assert (
        collect_rows(earlier_reader.read(LOG_TABLE))
        == collect_rows(earlier_reader.read(KEYED_TABLE))
        == []
    )
    assert collect_rows(reader.read(LOG_TABLE)) + collect_rows(
        reader.read(KEYED_TABLE)
    ) == [("a", 1), ("b", 2)]


def test_second_concurrent_writer_fails_to_commit(spark, store_dir):
    first_writer = Store(spark, store_dir)
    second_writer = Store(spark, store_dir)
    first_writer.notes["writer"], second_writer.notes["writer"] = 1, 2
    first_writer.commit()
    with pytest.raises(StorageError):
        second_writer.commit()
    assert Store(spark, store_dir).notes == {"writer": 1}


def test_divide_preserves_all_rows_and_allows_empty_split(spark, store_dir):
    store = Store(spark, store_dir)
    store.divide(
        make_df(spark, SCHEMA, [("a", 1), ("b", None)]),
        col("value") > 0,
        LOG_TABLE,
        OTHER_TABLE,
    )
    store.divide(
        make_df(spark, SCHEMA, [("c", 1)]), col("value") > 0, LOG_TABLE, OTHER_TABLE
    )
    assert collect_rows(store.read(LOG_TABLE)) == [("a", 1), ("c", 1)]
    assert collect_rows(store.read(OTHER_TABLE)) == [("b", None)]


def get_input_dirs(df) -> set[str]:
    return {file.rpartition("/")[0] for file in df.inputFiles()}


def test_reader_finds_latest_version_after_each_commit(spark, store_dir):
    writer = Store(spark, store_dir)
    for version in range(1, 20):
        writer.commit()
        assert Store(spark, store_dir).version == version


def test_loads_latest_commit_after_old_commits_are_pruned(spark, tmp_path):
    (tmp_path / "commits").mkdir()
    (tmp_path / "commits" / "000000000007.json").write_text(
        '{"tables": {}, "notes": {"a": 1}}'
    )
    assert Store(spark, str(tmp_path)).notes == {"a": 1}


@pytest.mark.parametrize(("history_rows", "is_rewritten"), [(3, True), (20_000, False)])
def test_compaction_preserves_upserts_without_rewriting_large_history(
    spark, store_dir, history_rows, is_rewritten
):
    rng = random.Random(0)
    store, expected = Store(spark, store_dir), {str(n): n for n in range(history_rows)}
    store.upsert(KEYED_TABLE, make_df(spark, SCHEMA, expected.items()))
    history_dirs = get_input_dirs(store.read(KEYED_TABLE))
    for step in range(MAX_FOLDERS + 1):
        keys = {str(step), *rng.sample([None, *"01234"], 2)}
        batch = {key: rng.choice([-1, None, step]) for key in keys}
        store.upsert(
            KEYED_TABLE,
            make_df(spark, SCHEMA, batch.items()),
            delete_if=col("value") < 0,
        )
        expected = {
            key: value for key, value in {**expected, **batch}.items() if value != -1
        }
        if step % 6 == 0:
            assert collect_rows(store.read(KEYED_TABLE)) == sort_rows(expected.items())
    assert len(get_input_dirs(store.read(KEYED_TABLE))) <= 4
    assert (
        history_dirs.isdisjoint(get_input_dirs(store.read(KEYED_TABLE))) == is_rewritten
    )


def test_compaction_preserves_appended_rows(spark, store_dir):
    store = Store(spark, store_dir)
    rows = [("a", n) for n in range(MAX_FOLDERS + 1)]
    for row in rows:
        store.append(LOG_TABLE, make_df(spark, SCHEMA, [row]))
    assert collect_rows(store.read(LOG_TABLE)) == rows
    assert len(get_input_dirs(store.read(LOG_TABLE))) == 2
