import os

import pyarrow as pa
import pytest

from opticart.plans import reports
from opticart.sources.tables import load_tables


@pytest.fixture(scope="module")
def db(spark):
    return load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_profitability_keeps_the_best_brands(db):
    every = reports.brand_profitability(db, min_margin=-10.0).collect()
    assert len(every) > 3 and reports.brand_profitability(db, min_margin=-10.0, top_n=3).collect() == every[:3]
