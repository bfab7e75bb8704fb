"""Tests that the README lists every job and that its example runs on a non-telecom dataset."""

import re
from pathlib import Path

from holdfast.cli import discover_jobs

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_every_job_is_listed():
    assert [name for name in discover_jobs() if f"`{name}`" not in README] == []


def test_operator_example_runs(spark):
    accounts = spark.range(2000).selectExpr(
        "id", "id % 97 AS balance", "IF(id % 5 = 0, 'trial', NULL) AS plan"
    )
    scope = {
        "accounts": accounts.selectExpr(
            "*", "int(plan <=> 'trial' AND balance < 80 OR id % 23 = 0) AS closed"
        )
    }
    exec(re.findall(r"```python\n(.*?)```", README, re.DOTALL)[-1], scope)
    explanations = scope["explained"].toPandas()
    assert (
        len(explanations) == 400
        and ((explanations.prediction == "Churn") == explanations.closed).mean() > 0.9
    )
