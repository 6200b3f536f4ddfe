"""Outages of jobs against a walk over all runs in order."""

import datetime as dt
import random

from costlens.operators import reports

SCHEMA = ("workspace_id string, job_id bigint, job_name string, run_id bigint, result_state string, state_message string, "
          "start_time bigint, end_time bigint, usage_date date")
DAY = 86_400_000


def _walk(runs):
    """(first failed run, failures, last message, start, recovering run, its end) of each outage."""
    outage = None
    for _, _, _, run_id, state, message, start, end, _ in sorted(runs, key=lambda run: (run[6], run[3])):
        if state == "FAILED":
            outage = outage or [run_id, 0, None, start, None, None]
            outage[1:3] = outage[1] + 1, message
        elif state == "SUCCESS" and outage:
            yield tuple([*outage[:4], run_id, end])
            outage = None
    if outage:
        yield tuple(outage)


def test_outages_within_and_across_days(spark):
    pick, runs = random.Random(6), []
    for job in range(12):
        states = pick.choice([["FAILED", "SUCCESS"], ["FAILED"] * 5 + ["SUCCESS", "CANCELED", None], ["FAILED"], ["SUCCESS"] * 5 + ["FAILED"]])
        for n in range(60):
            start = pick.randrange(12) * DAY // 2 + pick.randrange(5)
            runs.append(("w", job, None if job == 3 else f"job {job}", 100 * job + n, pick.choice(states), pick.choice(["a", "b", None]),
                         start, start + 10, dt.date(1970, 1, 1) + dt.timedelta(days=start // DAY)))
    found = reports.job_outages(spark.createDataFrame(runs + [("w", 1, "job 1", 9999, "FAILED", None, None, 5, None)], SCHEMA)).collect()
    expected = sorted(outage for job in range(12) for outage in _walk([run for run in runs if run[1] == job]))
    assert sorted((r.first_failed_run_id, r.failed_runs, r.last_message, r.started_at, r.recovered_run_id, r.recovered_at)
                  for r in found) == expected
    assert all(r.outage_ms == (r.recovered_at and r.recovered_at - r.started_at) for r in found)
