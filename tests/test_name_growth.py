"""Test that name join shuffle size and memory usage scale linearly with the input. All names are synthetic."""

import random
import time
import tracemalloc
from dataclasses import replace

import pyarrow as pa
import pytest

from leadloom import runtime
from tests.helpers import make_request, table
from tests.test_similarity import make_name_keys_df


def test_overlapping_jobs_restore_shuffle_cleanup_setting(spark):
    conf_key = runtime._SHUFFLE_CLEANUP_SETTING
    original_value = spark.conf.get(conf_key)
    overrides = [runtime._override_conf(spark, conf_key, "true") for _ in range(2)]
    for override in overrides:
        override.__enter__()
    for override in overrides:
        override.__exit__(None, None, None)
    assert spark.conf.get(conf_key) == original_value
