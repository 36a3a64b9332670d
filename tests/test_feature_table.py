"""The wide feature table: one row per distinct line, 76 features, defaults and parts agree."""

import datetime as dt
import math

import pytest
import regex

from tallyloom.plans.features import parts
from tallyloom.sources.dataset import open_dataset
from tests.oracle import data_dir


def test_wide_tables_are_built_by_methods_short_enough_to_compile(spark):
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    open_dataset(spark, data_dir("sf0.001"))
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) == 8000
