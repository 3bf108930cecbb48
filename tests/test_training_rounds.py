"""Boosting that grows until its metric settles, and the records that runs leave."""

import inspect
import math
import os
import random

import pytest

from partflow.jobs import flows
from partflow.models import boosting as bt


class Rounds:
    """Stands in for a model; only counts the rounds."""

    def grow(self, rounds):
        return rounds


def table(spark, rows=900):
    draw = random.Random(8)
    values = [(i, draw.random(), draw.random()) for i in range(rows)]
    parts = [(i, int(a + 0.3 * draw.random() > 0.95), a, b, "val" if i % 3 == 0 else "train") for i, a, b in values]
    return spark.createDataFrame(parts, "Id long, Response int, a double, b double, split string")


def test_flow_finds_its_own_run_folder(spark, data_root, monkeypatch):
    class Reached(Exception):
        pass

    folders = []

    def stage(spark, run_dir, name, build, partition_by=None):
        folders.append(run_dir)
        raise Reached

    monkeypatch.setattr(flows, "stage", stage)
    for p in (bt.BoostParams(), bt.BoostParams(), bt.BoostParams(seed=1)):
        with pytest.raises(Reached):
            flows.train_and_predict(spark, os.path.join(data_root, "sf0.001"), p=p)
    assert folders[0] == folders[1] != folders[2]


def test_run_folder_follows_inputs_and_settings(spark, data_root):
    folders = [flows.run_folder(spark, os.path.join(data_root, size), "flow", seed=seed)
               for size, seed in (("sf0.001", 1), ("sf0.001", 1), ("sf0.001", 2), ("sf0.01", 1))]
    assert folders[0] == folders[1] and len(set(folders)) == 3


def test_shard_windows_use_the_base_model():
    assert inspect.signature(flows.shard_window_importance).parameters["rounds"].default == bt.BoostParams().rounds
