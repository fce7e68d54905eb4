"""Restated revenue by hand, and the forecast test against fitting every product by itself."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

import numpy as np
import pytest

from tillroll.plans.changes import restated_revenue
from tillroll.sources.extracts import EXTRACT_HEADER

from stored_tables import folder


def test_restated_revenue_by_hand(spark):
    day = lambda n: dt.datetime(2023, 6, n)
    jan, feb = "1/5/2023 9:00", "2/5/2023 9:00"
    deliveries = {
        ("a", day(1)): [(2, jan, "1.005"), (1, feb, "4"), (1, "", "8")],
        ("a", day(2)): [(99, jan, "99")],  # in between: changes nothing
        ("a", day(3)): [(2, jan, "1.5"), (-1, jan, "7"), (1, "01/05/2023 9:00", "50")],  # the padded date is malformed
        ("b", day(2)): [(1, jan, "10")],
    }
    head = ",".join(header for header, _ in EXTRACT_HEADER)
    rows = []
    for (path, at), lines in deliveries.items():
        rows.append((path, at, 1, head))
        rows += [(path, at, n, f"1,A,x,{units},{when},{price},,Home") for n, (units, when, price) in enumerate(lines, 2)]
    found = restated_revenue(spark.createDataFrame(rows, "file_path string, landed_at timestamp, line_no int, line string"))
    assert {tuple(r) for r in found.collect()} == {
        (2023, 1, D("12.01"), D("13.00"), D("0.99")), (2023, 2, D("4.00"), D("0.00"), D("-4.00")), (None, None, D("8.00"), D("0.00"), D("-8.00")),
    }
