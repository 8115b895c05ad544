"""Plan checks: reports stay in the JVM and never pair rows without a join key."""

import contextlib
import inspect
import io

import pytest

from campaignlens import reports

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")

# Jobs and streams write outputs; their plans are checked through the reports they write.
WRITERS = {"tasks_ingest", "filings_ingest", "roster_ingest", "audit_job", "weekly_scoring_job", "monthly_scoring_job",
           "leaderboard_bundle_write", "campaign_reports_refresh", "export_with_display_headers",
           "audit_display_export", "chosen_period_run"}

REPORTS = sorted(
    name for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == reports.__name__
    and name not in WRITERS and not name.startswith("stream_")
)


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_or_cartesian_nodes(spark, data_dir, name):
    df = getattr(reports, name)(spark, f"{data_dir}/sf0.001")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    plan = out.getvalue()
    found = [node for node in FORBIDDEN if node in plan]
    assert not found, f"{name}: {found}"
