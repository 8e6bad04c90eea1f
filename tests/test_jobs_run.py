"""Every published job runs over the snapshot with nulls, repeated rows and repeated keys."""

import pytest

from tickertide import jobs

NAMES = sorted(n[: -len("_job")] for n in dir(jobs) if n.endswith("_job"))


@pytest.mark.parametrize("name", NAMES)
def test_job_runs_on_odd_rows(spark, odd, name):
    df = getattr(jobs, f"{name}_job")(spark, odd)
    rows = df.collect()
    assert len(df.columns) > 0
    if name not in {"check_unique", "check_not_null", "append_if_nonempty"}:
        assert rows, name
