"""Fault injection helpers for interrupting a job at a chosen point."""

from contextlib import contextmanager
from unittest.mock import patch

from campaign_engine.sources import filesystem


class Interrupted(Exception):
    pass


@contextmanager
def failing_before(folder, marker):
    """Fail after data has been written under `folder`, but before its marker file is created."""
    original_touch = filesystem.touch

    def fail_or_touch(spark, path):
        if path.startswith(str(folder)) and marker in path:
            raise Interrupted(path)
        original_touch(spark, path)

    with patch.object(filesystem, "touch", fail_or_touch):
        yield


def commit_marker_fragment(table, commit_number):
    """Return the path substring that identifies the given commit's marker file."""
    return f"{table}/_finished/{commit_number:06d}-"


def list_data_files(folder):
    """Return the set of part files under `folder`.

    Spark gives each part file a unique name, so equal sets mean that nothing was rewritten.
    """
    return set(folder.rglob("part-*"))
