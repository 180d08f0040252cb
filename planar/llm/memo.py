"""A dictionary that fills itself, for work that repeats word after word inside a task."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any


class Memo(dict):
    """Results of ``function`` by argument; ``trim`` empties it once it holds over ``limit``."""

    def __init__(self, function: Callable[[Hashable], Any], limit: int = 400_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key: Hashable) -> Any:
        value = self[key] = self.function(key)
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()


_KEPT: dict[tuple, Any] = {}


def keep(make: Callable[..., Any], *arguments: Hashable) -> Any:
    """``make(*arguments)``, which the Python worker keeps until it is asked for something else.

    Workers outlive their tasks, so what this remembers serves all tasks of a stage, and
    the next stage with a need of its own frees it.
    """
    key = (make, *arguments)
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make(*arguments)
    return _KEPT[key]
