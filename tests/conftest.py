"""Fixtures shared by all tests."""

import pytest

from shelfscope.plans.warehouse import Warehouse
from shelfscope.sources import scratch
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import get_data_dir, create_local_session, get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else get_data_dir("sf0.01")


@pytest.fixture
def raw_dir(tmp_path):
    path = tmp_path / "raw [new]"
    path.mkdir()
    return path


@pytest.fixture
def warehouse(spark, tmp_path):
    yield Warehouse(spark, str(tmp_path / "team's warehouse"), "laptops")
    spark.sql("DROP TABLE IF EXISTS laptops")


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every intermediate result materialized during the test."""
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(materialize):
        def wrapper(df, *args):
            plans.append(get_physical_plan(df))
            return materialize(df, *args)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", with_plan_capture(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(scratch, "_written", with_plan_capture(scratch._written))
    return plans
