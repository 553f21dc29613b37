"""The command line runs a named job and writes its result."""

from __future__ import annotations

import os

import pytest

from tests.compare import spark_rows
from tidemark.__main__ import find_job, main
from tidemark.plans import score_jobs


def test_cli_writes_a_job_result(spark, data_root, scratch):
    base = f"{data_root}/odd"
    out = os.path.join(scratch, "max")
    main(["class_max_score", base, "--out", out])
    assert spark_rows(spark.read.parquet(out)) == spark_rows(score_jobs.class_max_score(spark, base))


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
