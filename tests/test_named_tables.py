"""Slices and other rows in catalog tables: loads by name, repeated, partial and over vanished activity."""

import datetime as dt
import os
import uuid

import pytest

from feedscope.operators import slices
from feedscope.plans import building_blocks
from feedscope.sources import named_tables
from feedscope.sources.tables import SLICE_SCHEMA


def rows_of(df):
    return sorted(map(tuple, df.select(*SLICE_SCHEMA.fieldNames()).collect()), key=str)


@pytest.fixture
def table(spark, tmp_path):
    name = f"slices_{uuid.uuid4().hex}"
    named_tables.create_table(spark, name, SLICE_SCHEMA, location=str(tmp_path / "slices"))
    yield name
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_appending_adds_to_what_is_there(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    once = building_blocks.append_table(spark, base)
    name = f"activity_{uuid.uuid4().hex}"
    named_tables.create_table(spark, name, once.schema, location=str(tmp_path / name))
    for _ in range(2):
        twice = building_blocks.append_table(spark, base, name)
    assert 0 < 2 * once.count() == twice.count()
    assert twice.exceptAll(once).exceptAll(once).count() == 0
    spark.sql(f"DROP TABLE {name}")
