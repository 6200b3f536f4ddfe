"""Reports on data in which one key has most of the rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from costlens.operators import quality, reports

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "top": 1.0}


def test_quantiles_equal_those_of_all_values_in_order(spark):
    pick = np.random.default_rng(3)
    groups = {"hot": np.round(pick.lognormal(6, 2, 20_000), 3), "ties": np.repeat([1.5, 2.5], [700, 300]),
              "signed": pick.normal(0, 50, 501), "one": np.array([7.0]), None: np.array([0.0, -0.0, 3.0]), "none": np.array([])}
    rows = [(name, float(v)) for name, values in groups.items() for v in values] + [("none", None), ("hot", None)]
    table = spark.createDataFrame(rows, "job string, s double").repartition(8)
    found = {r.job: tuple(r)[1:] for r in reports.exact_quantiles(table, ["job"], "s", QUARTILES).collect()}
    assert set(found) == set(groups) - {"none"}
    for name, quartiles in found.items():
        assert quartiles == pytest.approx(np.quantile(groups[name], list(QUARTILES.values()))), name


@pytest.mark.parametrize("slots", [1, quality.KEY_SLOTS])
def test_only_rows_of_repeated_keys_are_compared(spark, monkeypatch, slots):
    monkeypatch.setattr(quality, "KEY_SLOTS", slots)
    keys = ["hot"] * 5000 + [None, None, "twice", "twice"] + [f"once-{i}" for i in range(3000)]
    table = spark.createDataFrame([(k, i % 7) for i, k in enumerate(keys)], "k string, v int")
    listed = quality.list_duplicates(table, ["k"], ["v"])
    assert {r.k: r["count"] for r in listed.groupBy("k").count().collect()} == {"hot": 4999, None: 1, "twice": 1}
    # Of the hot key's rows the first by "v" stays out.
    assert listed.where((F.col("k") == "hot") & (F.col("v") == 0)).count() == keys[::7].count("hot") - 1
