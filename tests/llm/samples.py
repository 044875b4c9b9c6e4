"""Small documents for the tests, all invented, with the odd rows every operator must take."""

from __future__ import annotations

import random

WORDS = ("river stone cloud paper green silent window carry under bright nine garden letter morning copper "
         "travel simple yellow market winter bridge answer number island").split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(words))


def documents() -> list[tuple[int | None, str | None]]:
    long = prose(1, 4000)
    base = prose(2, 120)
    edited = base.split()
    edited[60] = "changed"
    passage = prose(3, 30)
    return [
        (10, base), (4, base), (12, " ".join(edited)), (12, " ".join(edited)), (11, base.upper()),
        (20, passage + " " + prose(4, 40)), (21, prose(5, 40) + " " + passage), (22, passage + passage),
        (30, long), (31, long[:9000]), (40, None), (41, ""), (42, "   \n\t "), (43, "one"), (44, "ONE"),
        (45, "a b c d"), (46, "é ü 漢字 " * 20), (47, "é ü 漢字 " * 20), (48, "x" * 500), (49, "x" * 60), (50, "\0" * 120),
        (51, "\0" * 70), (None, base),
    ]


SCHEMA = "doc_id long, text string"
