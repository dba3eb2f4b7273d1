"""Tests for running Spark actions concurrently."""

from threading import Barrier
from time import sleep

import pytest

from dialtally.parallel import run_concurrently


def test_actions_run_concurrently_and_preserve_result_order(spark):
    both_running = Barrier(2, timeout=30)

    def action(result, seconds):
        both_running.wait()
        sleep(seconds)
        return result

    assert run_concurrently(
        spark, lambda: action("a", 0.1), lambda: action("b", 0)
    ) == ["a", "b"]
    assert run_concurrently(spark) == []


def test_error_is_raised_after_all_actions_finish(spark):
    finished = []

    def slow_action():
        sleep(0.2)
        finished.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert finished == ["slow"]


def test_actions_inherit_caller_scheduler_pool(spark):
    context = spark.sparkContext
    pool_property = "spark.scheduler.pool"
    context.setLocalProperty(pool_property, "nightly")
    try:
        assert run_concurrently(
            spark, lambda: context.getLocalProperty(pool_property)
        ) == ["nightly"]
    finally:
        context.setLocalProperty(pool_property, None)
