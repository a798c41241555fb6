"""Results for recurring strings, worked out once per Python worker and then looked up."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import islice
from typing import Any

# Longer strings hardly ever come again and are forgotten at once.
SHORT = 48


class Remembered:
    """Looks up ``compute``'s result for each of many strings and computes only new ones.

    ``compute`` takes a list of strings and gives a result, never None, for each. At most about ``limit``
    results are kept. When they are too many, the later half is forgotten: frequent strings come early.
    """

    def __init__(self, compute: Callable[[list], Iterable[Any]], limit: int):
        self.compute = compute
        self.limit = limit
        self.known: dict = {}

    def results(self, strings: list) -> list:
        found = list(map(self.known.get, strings))
        if None not in found:
            return found
        new = list({string for string, result in zip(strings, found) if result is None})
        results = dict(zip(new, self.compute(new)))
        if len(self.known) + len(new) > self.limit:
            self.known = dict(islice(self.known.items(), self.limit // 2))
        self.known.update((string, result) for string, result in results.items() if len(string) <= SHORT)
        return [results[string] if result is None else result for string, result in zip(strings, found)]
