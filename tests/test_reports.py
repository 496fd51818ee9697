"""Report jobs write exactly what the standalone queries return."""

import pytest

import compare
from pricelake.plans import analytics, reports


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("tables_dir", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,builds", [("analysis_report", reports.ANALYSES), ("dashboard_refresh", reports.DASHBOARD)])
def test_report_round_trip(spark, data_dir, tmp_path, tables_dir, job, builds):
    root = f"{data_dir}/{tables_dir}"
    out = str(tmp_path / job)
    manifest = getattr(reports, job)(spark, root, out)
    listed = {r["dataset"]: (r["path"], r["rows"]) for r in manifest.collect()}
    assert set(listed) == set(builds)
    for name, (path, count) in listed.items():
        expected = _rows(getattr(analytics, name)(spark, root))
        written = spark.read.parquet(path)
        assert written.columns == getattr(analytics, name)(spark, root).columns, name
        assert count == len(expected), name
        assert compare.diff(_rows(written), expected) == [], name


def test_report_refuses_an_existing_folder(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    out = str(tmp_path / "dash")
    reports.dashboard_refresh(spark, root, out)
    with pytest.raises(Exception):
        reports.dashboard_refresh(spark, root, out)
