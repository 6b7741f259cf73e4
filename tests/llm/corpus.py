"""Small invented corpora for the tests of the text operators."""

from __future__ import annotations

import random

SYLLABLES = {"xa": ["ka", "to", "mi", "ren", "sol", "ba"], "yb": ["schu", "gri", "ent", "vor", "lek", "ud"]}


def sentence(rng: random.Random, words: int, lang: str = "xa") -> str:
    """Made-up words of one made-up language."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


#: Texts that are easy to get wrong.
ODD = [None, "", " \t\n", "one", "One ONE one", "\x0b\x0c a b", "#*$ %&|<> \U0001f600", "a\n\na\nb\n a \na", "é É"]
