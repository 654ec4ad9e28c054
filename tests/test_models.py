"""Model fitting, persistence and the two recursive-forecast paths; isolation-forest invariants."""

import os
import threading

import numpy as np
import pandas as pd
import pytest

from wattline.operators import features, forecast
from wattline.sources.readers import read_processed


@pytest.fixture(scope="module")
def readings(spark, data_dir):
    frame = read_processed(spark, os.path.join(data_dir, "sf0.001", "processed_readings.parquet")).persist()
    yield frame
    frame.unpersist(blocking=True)


def test_horizon_below_one_fails(readings):
    with pytest.raises(ValueError):
        forecast.recursive_forecast(readings, forecast.LinearForecaster(0.0, {}), horizon=0)
