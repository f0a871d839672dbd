"""Helpers for inspecting job output files and injecting mid-job failures."""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest


def list_visible_files(root: Path) -> list[Path]:
    paths = (path for path in root.rglob("*") if path.is_file())
    return sorted(
        path
        for path in paths
        if not any(part[0] in "._" for part in path.relative_to(root).parts)
    )


def read_file_contents(root: Path) -> dict[str, str]:
    """Return the contents of each non-hidden file under ``root``, keyed by file name."""
    files = list_visible_files(root)
    assert len({path.name for path in files}) == len(files)
    return {path.name: path.read_text() for path in files}


def get_modification_times(root: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in list_visible_files(root)}


@contextmanager
def stopped_at(owner: type, method: str, *, call: int = 1):
    """Inject a failure on the given call (1-based) of a method and assert that the enclosed job raises it."""
    original, calls = getattr(owner, method), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(method)
        if len(calls) == call:
            raise RuntimeError("made-up stop")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, fail_on_nth_call), pytest.raises(
        Exception, match="made-up stop"
    ):
        yield
