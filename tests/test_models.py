"""Training: quality laws of the SVM, calibration and the exact solver, and the registry."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from churnguard.sources.registry import ModelRegistry


def _register(registry, dictionary, weight):
    return registry.register(
        "m", ["gender"], [weight], 0.5, (-1.0, 0.0), ["No", "Yes"], 7, dictionary, params={"max_iter": 1}, metrics={},
        max_iter=1, c_param=1.0, train_rows=1,
    )


def test_a_failed_registration_leaves_nothing_behind(spark, monkeypatch):
    registry = ModelRegistry(spark, tempfile.mkdtemp(prefix="registry-"))
    first = spark.createDataFrame([("gender", "a", 1)], "column string, value string, code int")
    second = spark.createDataFrame([("gender", "b", 5)], "column string, value string, code int")
    with monkeypatch.context() as broken:
        # The run record, written last, can't be built.
        broken.setattr("churnguard.sources.registry.RUN_SCHEMA", "no schema")
        with pytest.raises(Exception):
            _register(registry, first, 1.0)
    assert registry.versions().count() == 0 and registry.codes().count() == 0
    version, run_id = _register(registry, second, 2.0)
    assert version == 1
    row, dictionary = registry.load_run(run_id)
    assert row["weights"] == [2.0] and [tuple(r) for r in dictionary.collect()] == [("gender", "b", 5)]
