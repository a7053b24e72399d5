"""The command lines: exit codes, reruns and gates."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from marketlens.plans import incremental


def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_incremental_cli_is_safe_to_rerun(spark, capsys):
    table = tempfile.mkdtemp(prefix="inc-") + "/sales"
    assert incremental.main(["--data", small(), "--table", table]) == 0
    first = capsys.readouterr().out
    assert incremental.main(["--data", small(), "--table", table]) == 0
    assert capsys.readouterr().out.startswith("0 commits")
    assert not first.startswith("0 commits")
