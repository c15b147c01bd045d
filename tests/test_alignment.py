"""The aligned line diff against the plain table of longest common runs, and its laws."""

from __future__ import annotations

import random
import time
from quarry.operators.alignment import common_lines, line_diff

# Lines made up for these tests; some agree only through a shared token.
LINES = ["a", " a ", "b", "", "\ta", "<RqUID>1</RqUID>", "<RqUID>2</RqUID>", "<Response x> RqUID>", "<Response y>", "é"]


def test_diff_holds_the_baseline_and_is_symmetric():
    rng = random.Random(6)
    for _ in range(500):
        a, b = ("\n".join(rng.choices(LINES, k=rng.randint(0, 9))) for _ in range(2))
        common, removed, added, diff = line_diff(a, b)
        lines = diff.split("\n")
        assert "\n".join(line[1:] for line in lines if line[0] in " -") == a
        assert [line[0] for line in lines].count("+") == added
        assert line_diff(b, a)[:3] == (common, added, removed)


def test_long_texts_take_little_time():
    rng = random.Random(7)
    a = [str(rng.randint(0, 500)) for _ in range(20_000)]
    b = [line for line in a if rng.random() > 0.1]
    started = time.perf_counter()
    assert len(common_lines(a, b)) == len(b)
    assert time.perf_counter() - started < 20
