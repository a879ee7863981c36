"""Transactional outbox: publish documents as soon as their payments commit, and never before.

A job queues its documents in a hidden staging folder, commits, and then delivers them. The queue
is part of the commit, so if the job fails before delivering, the next delivery finishes the work.

A report replaces its previous version. A single file may contain payments, so it only replaces
paths the job has explicitly listed. Withdrawn files stay visible until all new files are published.
"""

from pyspark.sql import DataFrame

from tillsweep.sources.documents import (
    SUPERSEDED_FOLDER,
    OutputLayout,
    promote_staged_output,
    stage_documents,
)
from tillsweep.sources.files import FileSystem, unique_name
from tillsweep.sources.store import Store

# `Store.notes` keys: staged path -> target, targets to overwrite, withdrawn path -> interim path.
_QUEUED = "outbox"
_REPLACED = "outbox_replaces"
_WITHDRAWN = "outbox_withdraws"


def queue_documents(
    store: Store, lines_df: DataFrame, output_dir: str, layout: OutputLayout
) -> list[str]:
    """Stage documents under the output folder, queue them and return their staged paths."""
    staged_paths = stage_documents(
        lines_df, f"{output_dir}/_outbox/{unique_name('documents')}", layout
    )
    moves = {path: f"{output_dir}/{name}" for name, path in staged_paths.items()}
    store.notes.setdefault(_QUEUED, {}).update(moves)
    store.on_write("documents")
    return list(moves)


def allow_overwrite(store: Store, path: str) -> None:
    """Allow a queued file to overwrite `path`. It must contain everything in the existing file."""
    store.notes.setdefault(_REPLACED, []).append(path)


def queue_withdrawal(store: Store, path: str) -> None:
    """Schedule a file to be moved to `_superseded/` after all queued documents are delivered."""
    stem, _, extension = path.rpartition(".")
    store.notes.setdefault(_WITHDRAWN, {})[
        path
    ] = f"{stem}.{unique_name('old')}.{extension}"


def get_pending_deliveries(store: Store) -> dict[str, str]:
    """Map each undelivered document's staged path to its target, in delivery order."""
    moves = sorted(store.notes.get(_QUEUED, {}).items(), key=lambda move: move[1])
    return {
        path: target
        for path, target in moves
        if FileSystem(store.spark, path).exists(path)
    }


def get_blocked_deliveries(store: Store) -> dict[str, str]:
    """Return the pending files whose target already exists and may not be replaced."""
    replaceable = {*store.notes.get(_REPLACED, ()), *store.notes.get(_WITHDRAWN, ())}
    blocked = {}
    for staged_path, target in get_pending_deliveries(store).items():
        fs = FileSystem(store.spark, target)
        if target not in replaceable and fs.is_file(staged_path) and fs.exists(target):
            blocked[staged_path] = target
    return blocked


def retarget_document(store: Store, target: str, new_target: str) -> None:
    queued = store.notes[_QUEUED]
    queued.update(
        {
            staged_path: new_target
            for staged_path, path in queued.items()
            if path == target
        }
    )


def deliver_documents(store: Store) -> list[str]:
    """Move committed documents to their targets and return the newly delivered paths.

    Idempotent: each step is a rename that is skipped if already done. Fails on a blocked file.
    """
    overwrites = set(store.notes.get(_REPLACED, ()))
    withdrawals = store.notes.get(_WITHDRAWN, {})
    pending = get_pending_deliveries(store)
    for staged_path, target in pending.items():
        fs = FileSystem(store.spark, target)
        if target in withdrawals:
            _move_to_interim_path(store, target, withdrawals[target])
        if target in overwrites or not fs.is_file(staged_path):
            promote_staged_output(fs, staged_path, target)
        else:
            fs.move(staged_path, target)
        store.on_write(target)
    queued_targets = set(store.notes.get(_QUEUED, {}).values())
    for path, interim_path in withdrawals.items():
        fs = FileSystem(store.spark, path)
        if path not in queued_targets:
            _move_to_interim_path(store, path, interim_path)
        if fs.exists(interim_path):
            fs.move(interim_path, _get_superseded_path(interim_path))
            store.on_write(_get_superseded_path(interim_path))
    for key in _QUEUED, _REPLACED, _WITHDRAWN:
        store.notes.pop(key, None)
    return list(pending.values())


def _move_to_interim_path(store: Store, path: str, interim_path: str) -> None:
    """Rename a file to a visible interim path, at most once because `path` may be reused."""
    fs = FileSystem(store.spark, path)
    if fs.exists(path) and not any(
        map(fs.exists, (interim_path, _get_superseded_path(interim_path)))
    ):
        fs.move(path, interim_path)
        store.on_write(interim_path)


def _get_superseded_path(interim_path: str) -> str:
    folder, _, name = interim_path.rpartition("/")
    return f"{folder}/{SUPERSEDED_FOLDER}/{name}"
