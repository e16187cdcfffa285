"""Large pixel tables are dealt out to more tasks, so that a task's memory stays the same."""
import re

import pytest

from terrapane.operators import mosaic, temporal
from terrapane.plans import aois, scenes
from terrapane.sources import tables


def tiles(operator):
    return lambda spark, sf: operator(tables.read_table(spark, sf, "tile_px"))


JOBS = {
    "interpolate_gaps": tiles(temporal.interpolate_gaps),
    "shadow_flag": scenes.shadow_flag,
    "align_extent": tiles(mosaic.align_extent),
    "join_cloud_probability": scenes.join_cloud_probability,
    "apply_mask": scenes.apply_mask,
    "dark_pixels": scenes.dark_pixels,
    "mask_water_class": scenes.mask_water_class,
    "mask_water_index": scenes.mask_water_index,
    "valid_mask": scenes.valid_mask,
    "cloud_flag": scenes.cloud_flag,
    "aoi_vegetation": aois.aoi_vegetation,
}


@pytest.mark.parametrize("name", JOBS)
def test_tasks_grow_with_the_rows(spark, sf, monkeypatch, name):
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    plan = JOBS[name](spark, sf)._jdf.queryExecution().executedPlan().toString()
    stated = [int(n) for n in re.findall(r"hashpartitioning\([^)]*, (\d+)\), REPARTITION_BY_NUM", plan)]
    assert stated and min(stated) > 100
