"""Small made-up texts with the odd rows that every text operator must handle."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and stone river light under copper garden seven paper winter cloud market silver road".split()


def made_up(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(("", "", str(rng.randrange(90)), ",")) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Texts by id: null, empty, blank, tiny, repeated, nearly repeated, long and non-ASCII ones."""
    rng = random.Random(5)
    base = made_up(rng, 120)
    words = base.split()
    near = " ".join(["CHANGED", *words[1:]])
    chain = " ".join([*words[:-9], "another", "ending", "was", "written"])
    out = [None, "", " \t\n", "one", "one two three", "ONE two three", base, base, base.upper(), near, chain]
    out += [made_up(rng, rng.randrange(5, 60)) for _ in range(20)]
    out += [made_up(rng, 6000), "Éa\u00a0b ñ<|endoftext|> 'll don't, x.y. \U0001f600 ǆ \u0130stanbul", "!!! ### ,.", "same line\n" * 30]
    return dict(enumerate(out))


@pytest.fixture(scope="session")
def documents(spark, texts):
    """Ids and texts, with further columns whose names the operators use themselves."""
    rows = [(k, text, "x", 1) for k, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, component int").repartition(3)
