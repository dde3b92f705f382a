"""A bounded memory of computed values that keeps what is used often."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any


class Memo(dict):
    """``memo[key]`` computes a value once, as long as the key is remembered.

    Holds up to ``limit`` new entries, and the generation before them while it is asked for.
    """

    def __init__(self, compute: Callable[[Any], Any], limit: int):
        super().__init__()
        self.compute, self.limit, self.old = compute, limit, {}

    def __missing__(self, key: Hashable) -> Any:
        value = self.old.pop(key, None)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.old = {}
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value
