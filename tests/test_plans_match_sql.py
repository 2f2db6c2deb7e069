"""Tests that plans with exact results match their reference SQL and that all plans handle empty input."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tapeloom.cli import get_all_plans
from tapeloom.plans import sql
from tests import awkward_market
from tests.comparison import assert_same_rows, expected_rows
from tests.conftest import LARGE_SCALE_SETTINGS

PLANS_WITH_SQL = [name for name in get_all_plans() if name in sql.names()]
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "SinglePartition",
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    awkward_market.write(data_dir, seed=0, scale=0)
    return str(data_dir)


@pytest.fixture(scope="module")
def job_plans(spark) -> Iterator[None]:
    """Fail any Parquet write or checkpoint whose physical plan contains an unscalable operator."""

    def with_plan_check(action, get_df):
        def wrapper(instance, *args, **kwargs):
            physical_plan = (
                get_df(instance)._jdf.queryExecution().executedPlan().toString()
            )
            assert not [
                operator
                for operator in UNSCALABLE_OPERATORS
                if operator in physical_plan
            ], physical_plan
            return action(instance, *args, **kwargs)

        return wrapper

    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            with_plan_check(DataFrameWriter.parquet, lambda writer: writer._df),
        )
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            with_plan_check(dataframe_cls.checkpoint, lambda df: df),
        )
        yield


@pytest.fixture(scope="module")
def outcomes(
    request: pytest.FixtureRequest, spark, job_plans
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a (rows, physical plan) future per selected case. Cases run concurrently since small jobs mostly wait."""

    def run_plan(name: str, data_dir: str, spark_conf: dict) -> tuple[pa.Table, str]:
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, str(value))
        result_df = get_all_plans()[name](session, data_dir)
        physical_plan = result_df._jdf.queryExecution().executedPlan().toString()
        return result_df.toArrow(), physical_plan

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["folder"]): pool.submit(
                run_plan,
                case["name"],
                request.getfixturevalue(case["folder"]),
                LARGE_SCALE_SETTINGS if case["folder"] == "awkward_dir" else {},
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(request, outcomes, name, folder):
    expected = expected_rows(name, request.getfixturevalue(folder))
    actual, physical_plan = outcomes[name, folder].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in physical_plan
    ]


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", get_all_plans())
def test_empty_input_returns_no_rows_except_table_metadata(outcomes, name, folder):
    actual, _ = outcomes[name, folder].result()
    assert actual.num_rows == (8 if name in ("tables_provision", "tables_clear") else 0)
