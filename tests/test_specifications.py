"""Every ready-made query that has a SQL specification returns exactly what that says."""

from collections import defaultdict

import pytest

from ledgerhound.plans.catalog import all_queries, specification
from ledgerhound.session import map_concurrently
from tests.support import assert_matches_sql, data_folder

QUERIES_BY_AREA = defaultdict(list)
for specified in filter(specification, all_queries().values()):
    QUERIES_BY_AREA[specified.__module__.rpartition(".")[2]].append(specified)


def assert_area_matches(spark, area: str, folder: str) -> None:
    """On tables this small a query mostly waits for planning, so an area's queries run side by side."""

    def check(query) -> None:
        try:
            assert_matches_sql(query(spark, folder), specification(query), folder)
        except Exception as error:
            error.add_note(f"in the query {query.__name__}")
            raise

    map_concurrently(spark, check, QUERIES_BY_AREA[area])


@pytest.mark.parametrize("area", QUERIES_BY_AREA)
def test_on_the_sample_tables(spark, area):
    assert_area_matches(spark, area, data_folder("sf0.001"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("area", QUERIES_BY_AREA)
def test_on_awkward_tables_with_hot_groups_split(spark, awkward_data, area):
    assert_area_matches(spark, area, awkward_data)
