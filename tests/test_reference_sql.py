"""Each core report equals its independent DuckDB formulation on real-shaped tables."""

import pytest

from campaignlens import reports
from campaignlens.plans.investigation_sql import INVESTIGATION_SQL
from campaignlens.plans.reference_sql import REFERENCE_SQL
from compare import assert_same_rows, duckdb_rows

STATEMENTS = REFERENCE_SQL | INVESTIGATION_SQL


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_reference_sql(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    cols, rows = duckdb_rows(root, STATEMENTS[name])
    assert_same_rows(getattr(reports, name)(spark, root), cols, rows)
