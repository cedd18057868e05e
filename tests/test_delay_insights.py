"""Explained predictions, ranges around them, late arrivals and models by airport."""

import math
import random
import tempfile
from itertools import permutations

import pytest

from tabflow.plans import airport_models


def test_airports_with_history_get_their_own_model(spark):
    # The delay rises with the wind at one airport, falls at the other; a third has few legs.
    rng = random.Random(3)
    rows = [(i, a := rng.choice("PPPQQQR") if i % 50 else "R", w := rng.gauss(0, 1), 50 + {"P": 9, "Q": -9, "R": 0}[a] * w + rng.gauss(0, 1)) for i in range(3000)]
    legs = spark.createDataFrame(rows, "flight_id long, Dep_Airport string, wspd double, Arr_Delay double")
    history = legs.where("Dep_Airport != 'R' OR flight_id < 300")
    models = airport_models.fit_airport_models(history, ["wspd"], penalty=0.01)
    path = tempfile.mkdtemp(prefix="tabflow-test-")
    models.save(path)
    new = spark.createDataFrame([(1, "P", 1.0), (2, "Q", 1.0), (3, "R", 1.0), (4, "S", None)], "flight_id long, Dep_Airport string, wspd double")
    found = {r.Dep_Airport: r for r in models.predict(new).collect()}
    assert found == {r.Dep_Airport: r for r in airport_models.load_airport_models(spark, path).predict(new).collect()}
    assert found["P"].prediction == pytest.approx(59, abs=0.5) and found["Q"].prediction == pytest.approx(41, abs=0.5)
    assert [found[a].model for a in "PQRS"] == ["own", "own", "shared", "shared"] and found["S"].train_rows == 0
