import collections

import numpy as np

from hourwise.jobs import analysis as jobs
from hourwise.plans.segments import demand_segments

SCHEMA = "date date, hour int, casual_percentage double, total_rentals long"


def _distance(points, at):
    """The squared distances of all points to the mean of their group."""
    return sum(((points[at == k] - points[at == k].mean(axis=0)) ** 2).sum() for k in np.unique(at))


def _least_distance(points, groups=4, starts=60):
    draw, best = np.random.default_rng(1), np.inf
    for _ in range(starts):
        centers = points[draw.choice(len(points), groups, replace=False)]
        for _ in range(60):
            at = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
            centers = np.array([points[at == k].mean(axis=0) if (at == k).any() else centers[k] for k in range(groups)])
        best = min(best, _distance(points, at))
    return best


def test_segments_are_close_to_the_best(spark, small_dir, workdir):
    rows = jobs.demand_segments(spark, small_dir, workdir + "/summary").collect()
    points = np.array([(r.casual_percentage, r.total_rentals) for r in rows], float)
    at = np.array([r.segment for r in rows])
    scaled = (points - points.mean(axis=0)) / points.std(axis=0)
    assert _distance(scaled, at) <= 1.05 * _least_distance(scaled)
    means = [points[at == k, 1].mean() for k in (1, 2, 3, 4)]
    assert means == sorted(means)
    summary = {r.segment: r.hours for r in spark.read.json(workdir + "/summary").collect()}
    assert summary == collections.Counter(at.tolist())


def test_few_different_hours_are_segments_of_their_own(spark):
    # Made-up hours: three different ones, one of them repeated, and one without a casual share.
    rows = [(None, 1, 10.0, 5), (None, 1, 10.0, 5), (None, 2, 10.0, 3), (None, None, 20.0, 9), (None, 4, None, 7)]
    found = demand_segments(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.total_rentals, r.segment) for r in found) == [(3, 1), (5, 2), (5, 2), (9, 3)]
    assert demand_segments(spark.createDataFrame([], SCHEMA)).collect() == []
