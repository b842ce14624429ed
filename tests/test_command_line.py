"""The command-line runner: every job is offered and results can be written to a new folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from conftest import sf_dir
from coursestats import jobs
from coursestats.__main__ import job_names, main


def test_every_job_is_offered():
    names = job_names()
    assert "courses_per_department" in names and "merge_export_corrections" in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_output_goes_to_a_new_folder(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="coursestats-cli-"), "result")
    assert main(["most_active_student", sf_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1
    with pytest.raises(Exception):
        main(["most_active_student", sf_dir("sf0.001"), "--output", out])
