"""Helpers for injecting write failures and checking which files a job reads or writes."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from railhouse.sources.table import Table


@contextmanager
def crash_before(method: str, table_name: str):
    """Patch ``method`` to raise for the named table, and assert that the block fails with that error."""
    original_method = getattr(Table, method)

    def fail_on_target_table(table, *args, **kwargs):
        if table.name == table_name:
            raise RuntimeError("simulated crash")
        return original_method(table, *args, **kwargs)

    with patch.object(Table, method, fail_on_target_table), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def list_data_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def make_unreadable(folder: str) -> set[Path]:
    """Corrupt the data files in ``folder`` so that any job that reads one fails."""
    paths = list_data_files(folder)
    assert paths
    for path in paths:
        path.write_bytes(b"not a Parquet file")
    return paths
