"""Package-level tests for import isolation, report documentation and JVM-only execution."""

import re
from importlib import resources
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from pacegate import cli
from pacegate.llm import queries
from pacegate.plans.catalog import get_area_jobs
from tests.results import get_physical_plan


def test_other_packages_do_not_import_llm():
    package_root = Path(resources.files("pacegate"))
    non_llm_files = [
        file
        for file in package_root.rglob("*.py")
        if file.parent != package_root / "llm"
    ]
    assert (
        non_llm_files
        and [file for file in non_llm_files if re.search(r"\bllm\b", file.read_text())]
        == []
    )


def test_cli_help_and_readme_list_every_report():
    readme = (Path(__file__).parents[2] / "README.md").read_text(encoding="utf-8")
    usage = cli.build_parser(get_area_jobs("llm")).format_help()
    assert [
        name
        for name in get_area_jobs("llm")
        if f"`{name}`" not in readme or name not in usage
    ] == []


@pytest.mark.parametrize(
    "report",
    [
        queries.host_quality_report,
        queries.conversation_report,
        queries.contamination_report,
    ],
)
def test_report_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_root, monkeypatch, report
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_physical_plan(report(spark, str(sample_root / "sf0.001"))))
    assert len(plans) > 2 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", str(plans)
    )
