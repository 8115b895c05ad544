"""Runs of a chosen period, audit lists in words, and the roster typed by hand."""

import pytest

from campaignlens.config import DEFAULT
from campaignlens.jobs import period


@pytest.mark.parametrize(
    "arguments",
    [
        ["2019-02-30", "2019-03-01"], ["20191101", "2019-11-30"], ["2019-11-30", "2019-11-01"],
        ["2019-11-01", "2019-11-30", "yearly"], ["2019-11-01", "2019-11-29", "monthly"], ["2019-11-01", "2019-12-31", "monthly"],
    ],
)
def test_wrong_arguments_stop_the_run_before_any_output(spark, data_dir, tmp_path, arguments):
    with pytest.raises(ValueError):
        period.main([f"{data_dir}/sf0.001", str(tmp_path / "out"), *arguments], spark)
    assert not (tmp_path / "out").exists()
