"""Restarts and reruns of the monthly job."""

import datetime as dt
import os

import pytest

from dwell.plans import monthly

AS_OF = dt.date(2026, 3, 15)


def test_a_finished_run_is_computed_anew_and_a_stopped_one_continues(spark, data_root, scratch, monkeypatch):
    small, large = (os.path.join(data_root, d) for d in ("sf0.001", "sf0.01"))
    first = monthly.monthly_status_report(spark, small, AS_OF, scratch).count()
    done = monthly.search_pages.newest_occurrences
    with monkeypatch.context() as stop:
        stop.setattr(monthly.search_pages, "occurrence_transitions", lambda newest: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            monthly.monthly_status_report(spark, large, AS_OF, scratch)
    calls = []
    monkeypatch.setattr(monthly.search_pages, "newest_occurrences", lambda pages: calls.append(1) or done(pages))
    assert monthly.monthly_status_report(spark, large, AS_OF, scratch).count() > first
    assert not calls
    assert monthly.run_folder(spark, small, AS_OF) != monthly.run_folder(spark, large, AS_OF)
