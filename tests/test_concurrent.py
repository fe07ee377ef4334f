"""Submitting independent Spark actions from driver threads."""

from __future__ import annotations

import time

import pytest

from shoplake.plans.concurrent import run_all


def test_results_keep_task_order(spark):
    tasks = {n: (lambda n=n: spark.range(n).count()) for n in (5, 1, 3)}
    assert list(run_all(tasks).items()) == [(5, 5), (1, 1), (3, 3)]


def test_failure_is_raised_after_every_task_finished():
    finished = []

    def slow():
        time.sleep(0.2)
        finished.append("slow")
        return 1

    def broken():
        raise RuntimeError("boom")

    with pytest.raises(RuntimeError):
        run_all({"broken": broken, "slow": slow})
    assert finished == ["slow"]


def test_single_and_empty_task_sets():
    assert run_all({}) == {}
    assert run_all({"only": lambda: 7}) == {"only": 7}
