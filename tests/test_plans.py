"""Physical plans: pushed filters, pruned columns, broadcast dimensions, group limits, no Python."""

import contextlib
import io
import os

import pytest

from pollstar.plans import analyses as A
from pollstar.plans import raw as R
from pollstar.plans import reports


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["salary_percentile", "top_technologies", "compensation_rank",
                                  "desired_technologies", "compensation_comparison"])
def test_analyses_stay_in_the_jvm(spark, sf_dir, name):
    text = plan(getattr(A, "run_" + name)(spark, sf_dir))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_salary_scan_is_pruned_and_filtered(spark, sf_dir):
    text = plan(A.run_salary_percentile(spark, sf_dir))
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema: struct<")]
    assert any("language_worked_with" not in s and "converted_comp_yearly" in s for s in scan)
    assert "IsNotNull(converted_comp_yearly)" in text
    assert "BroadcastHashJoin" in text


def test_top_k_uses_group_limit(spark, sf_dir):
    assert "WindowGroupLimit" in plan(A.run_top_technologies(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan(A.run_desired_technologies(spark, sf_dir))


def test_latest_record_limits_each_key_before_the_shuffle(spark, sf_dir):
    text = plan(R.run_latest_accepted_responses(spark, sf_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_constraint_checks_read_the_facts_once(spark, sf_dir):
    text = plan(reports.run_check_star_constraints(spark, sf_dir))
    assert sum("Location" in line and "response_facts" in line for line in text.splitlines()) == 1
