"""Every job against its reference SQL in DuckDB, on the small and the irregular data sets."""

import pytest

from compare import assert_same
from spokewise import jobs
from spokewise.reference_sql import REFERENCE_SQL

# The law of cosines loses precision for very short trips (acos near 1), so
# engines with different trigonometric functions agree only to about 0.1 m per trip.
ABSOLUTE_TOLERANCE = {"bike_great_circle_mileage": 1e-3}


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, data_set, name):
    data_dir = f"{data_root}/{data_set}"
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, data_dir, REFERENCE_SQL[name], tol=ABSOLUTE_TOLERANCE.get(name, 1e-9))
