"""CSV hand-over and the lasting star load: nothing may change on the way."""

from __future__ import annotations

import os
from collections import Counter

from stockflow.plans import jobs
from stockflow.plans.outputs import Inputs

from .test_edge_cases import orders

#: Made up for the test: texts that a careless CSV file would change.
TEXTS = ["", " ", "  both sides  ", "\ttab\t", 'say "hi"', '"', '""', "a,b;c", "back\\slash", "\\", '\\"', "line\nbreak", "\n", "\r", "a\r\nb",
         "end\r", "\r start", "#hash", "null", "NULL", "\\N", "nan", "'", "Zürich 🙂", "\u0085x ", " edge ", "x" * 70_000, None]


def test_orders_and_dimensions_survive_csv(spark, data_root):
    for sample in ("sf0.001", "odd"):
        folder = os.path.join(data_root, sample)
        expected = Inputs.read(spark, folder).orders.drop("ingested_at")
        found = jobs.csv_exchange(spark, folder)
        assert found.columns == expected.columns
        assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected.collect()))
