"""Tests of worker model caching and session config restoration."""

from __future__ import annotations

import pytest

from strata.llm.execution import limit_arrow_batch_size, worker_model


def test_arrow_batch_size_is_restored_after_exception(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    with pytest.raises(ValueError), limit_arrow_batch_size(spark):
        assert spark.conf.get(config_key) != original_value
        raise ValueError
    assert spark.conf.get(config_key) == original_value


def test_model_is_cached_until_another_is_loaded():
    load_list = worker_model(lambda contents: list(contents))
    load_set = worker_model(lambda contents: set(contents))
    cached_model = load_list("abc")
    assert load_list("abc") is cached_model
    assert load_set("abc") == {"a", "b", "c"}
    assert load_list("abc") == cached_model and load_list("abc") is not cached_model
