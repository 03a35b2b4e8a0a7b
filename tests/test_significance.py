"""Significance of lifts against a loop over all choices, on invented leads."""

import math
import random
from itertools import combinations

import numpy as np

from geotwin.plans import significance

WEEKS = 8


def test_p_values_equal_a_loop_over_all_choices(spark):
    rng = random.Random(2)
    leads = {(m, w): rng.randrange(1, 30) for m in range(1, 9) for w in range(1, WEEKS + 1)}
    leads |= {(9, w): 0 for w in range(1, WEEKS + 1)}
    # Market 8 stands in both arms of test 2; test 3 has one market without leads, test 4 no control.
    arms = {1: ((1, 2, 3), (4, 5, 6, 7), 5, 6), 2: ((1, 4, 8), (2, 3, 8), 4, None), 3: ((9,), (1, 2), 4, 5), 4: ((1, 2), (), 4, 5)}
    tests = [(t, m, arm, start, end) for t, (a, b, start, end) in arms.items() for arm, ms in (("test", a), ("control", b)) for m in ms]
    tests = spark.createDataFrame(tests, "test_id long, market_id long, arm string, start_week int, end_week int")
    panel = spark.createDataFrame([(m, w, n) for (m, w), n in leads.items()], "market_id long, week int, leads long")
    got = {r["test_id"]: r for r in significance.lift_significance(tests, panel, n_weeks=WEEKS).collect()}

    def ratio(test, control, start, end):
        sums = [sum(leads[m, w] for m in ms for w in weeks) for ms in (test, control) for weeks in (range(start, end + 1), range(1, start))]
        return sums[0] / sums[1] / (sums[2] / sums[3])

    for t in (1, 2):
        a, b, start, end = arms[t]
        test, control = set(a) - set(b), set(b) - set(a)
        real = ratio(test, control, start, end or WEEKS)
        drawn = [ratio(c, (test | control) - set(c), start, end or WEEKS) for c in combinations(test | control, len(test))]
        share = sum(max(x, 1 / x) >= max(real, 1 / real) - 1e-9 for x in drawn) / len(drawn)
        assert (got[t]["n_test_markets"], got[t]["n_control_markets"], got[t]["n_draws"]) == (len(test), len(control), len(drawn))
        assert math.isclose(got[t]["lift"], real - 1) and math.isclose(got[t]["p_value"], share)
    assert (got[3]["n_draws"], got[3]["lift"], got[3]["p_value"]) == (3, None, None)
    assert (got[4]["n_control_markets"], got[4]["n_draws"], got[4]["p_value"]) == (0, 1, None)


def test_drawn_choices_treat_the_right_number():
    treated = significance._treated(30, 12, seed=1)
    assert treated.shape == (significance.CHOICES, 30) and (treated.sum(axis=1) == 12).all()
    assert np.allclose(treated.mean(axis=0), 0.4, atol=0.01)
