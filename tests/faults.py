"""Fault injection helpers that simulate a crash between a write and its commit."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from ledgertide.sources.tables import Table

_failing_commit_targets: set[str] = set()


def patch_commits_for_fault_injection():
    """Return a `Table._commit` patch that enables `stopped_before_commit_to` across threads."""
    original_commit = Table._commit

    def commit_or_fail(table, *args):
        if table.path.endswith(tuple(_failing_commit_targets)):
            raise OSError("stopped for the test")
        original_commit(table, *args)

    return patch.object(Table, "_commit", commit_or_fail)


@contextmanager
def stopped_before_commit_to(path_ending: str):
    """Inject and expect a failure after the table's files are written but before the commit."""
    _failing_commit_targets.add(path_ending)
    try:
        with pytest.raises(Exception, match="stopped for the test"):
            yield
    finally:
        _failing_commit_targets.remove(path_ending)


def delete_last_checkpoint_commit(checkpoint_dir) -> None:
    """Delete the latest commit log entry to simulate a crash right after the last batch's write."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
