"""Stop-word lists for term extraction."""

from __future__ import annotations

from functools import lru_cache
from importlib import resources


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    """The 318-word English stop list of the scikit-learn text vectorisers.

    Kept as a plain word-per-line file beside this module, in alphabetical order.
    """
    text = resources.files(__package__).joinpath("english_stop_words.txt").read_text(encoding="utf-8")
    return tuple(w for w in (line.strip() for line in text.splitlines()) if w)
