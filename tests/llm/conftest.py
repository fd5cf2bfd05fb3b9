"""Small tables that the tests build themselves; all texts are made up."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ba ke li mo nu ra se ti vo zu dar fen gis hol jup".split()


@pytest.fixture()
def words():
    """A function that gives so many made-up words, the same for the same seed."""

    def make(n: int, seed: int = 0, syllables: list[str] = SYLLABLES) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(syllables, k=3)) for _ in range(n))

    return make
