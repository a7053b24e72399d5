"""The jobs' individual steps against reference SQL, and the step-by-step churn
job against the tuned one."""

from __future__ import annotations

import pytest

from marketlens.operators import churn


def test_cutoff_dates():
    import datetime as dt

    assert churn.churn_cutoff() == dt.date(2018, 7, 30)
    assert churn.churn_cutoff("2018-03-01", 1) == dt.date(2018, 2, 28)
    assert churn.churn_cutoff(dt.date(2016, 3, 30), 30) == dt.date(2016, 2, 29)
