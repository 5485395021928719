"""Approximate queries against exact answers over the same tables."""

import math
from collections import defaultdict

from scorewright.plans import quality


def test_approx_quantiles_within_rank_error(spark, sf_small):
    scores = defaultdict(list)
    rows = quality.score_distribution(spark, sf_small).collect()
    for r in rows:
        scores[(r.export_name, r.field)] += [r.score] * r.cells
    got = {(r.export_name, r.field): r for r in quality.approx_score_quantiles(spark, sf_small).collect()}
    assert got.keys() == scores.keys()
    for k, values in scores.items():
        values.sort()
        n = len(values)
        assert got[k].n == n
        for p, v in ((0.25, got[k].q25), (0.5, got[k].q50), (0.75, got[k].q75)):
            target = math.ceil(p * n)
            # ranks (1-based) at which v occurs in the sorted scores
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo <= hi, (k, p, v)
            dist = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert dist <= 0.01 * n, (k, p, v, target, lo, hi)
