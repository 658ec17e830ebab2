"""Test that jobs return the same results from a loaded warehouse and from a data folder."""

import uuid

import pytest
from rxlake.layers import DataFolder
from rxlake.models.queries import saved_model_forecast
from rxlake.reports.queries import top_brand_spenders
from rxlake.settings import REGIONAL
from tests.helpers import values


def test_data_folder_filters_to_configured_states(spark, odd_folder):
    regional = DataFolder(spark, odd_folder, REGIONAL).profiles("state")
    assert set(values(regional, "state")) == set(REGIONAL.states)
