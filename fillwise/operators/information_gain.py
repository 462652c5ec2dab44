"""A feature scorer from counts: how many bits a feature tells about the class, per unit of price."""

from __future__ import annotations

import functools
import math

from .feedback import ScoringWindow

NUMBER_VALUES = 10


def _counted(value, kind: str):
    """Scaled numbers fall into ten equal parts of [0, 1]; what lies outside goes to the nearest part."""
    if kind != "numeric":
        return value
    return min(max(math.floor(NUMBER_VALUES * round(value, 12)), 0), NUMBER_VALUES - 1)


@functools.cache
def _weight(n: int) -> float:
    return n * math.log2(n)


def _bits(counts) -> float:
    """n times the entropy of n things that fall into groups of these sizes."""
    n = sum(counts)
    return _weight(n) - sum([_weight(c) for c in counts]) if len(counts) > 1 else 0.0


class InformationGain(ScoringWindow):
    """Counts of classes by value for each feature, kept up as rows enter and leave the window.

    A merit is the entropy of the class minus its mean entropy given the value, over the rows where the feature is
    present, divided by the price where that is above 0. It is rounded to 12 decimals and never negative.
    A group's entropy, and a merit, is kept until a value enters or leaves. Counts are whole numbers, so they stay exact.
    """

    def clear(self) -> None:
        self.kinds = [f.kind for f in self.features]
        self.classes: list[dict] = [{} for _ in self.features]
        self.by_value: list[dict] = [{} for _ in self.features]
        self.given: list[dict] = [{} for _ in self.features]
        self.changed: list[set] = [set() for _ in self.features]
        self.kept: list[float | None] = [None] * len(self.features)

    def recount(self) -> None:
        pass

    def count(self, label, values, sign: int) -> None:
        for i, value in enumerate(values):
            if value is None:
                continue
            value = _counted(value, self.kinds[i])
            self.changed[i].add(value)
            groups = self.by_value[i]
            if value not in groups:
                groups[value] = {}
            for counts in (self.classes[i], groups[value]):
                n = counts.get(label, 0) + sign
                if n:
                    counts[label] = n
                else:
                    del counts[label]
            if not groups[value]:
                del groups[value]

    def _merit(self, i: int, cost: float) -> float | None:
        given, groups, classes = self.given[i], self.by_value[i], self.classes[i]
        for value in self.changed[i]:
            if value in groups:
                given[value] = _bits(groups[value].values())
            else:
                given.pop(value, None)
        if not classes:
            return None
        gain = (_bits(classes.values()) - math.fsum(given.values())) / sum(classes.values())
        return max(round(gain / cost if cost > 0 else gain, 12), 0.0)

    def merits(self) -> dict[str, float]:
        out = {}
        for i, f in enumerate(self.features):
            if self.changed[i]:
                self.kept[i] = self._merit(i, f.cost)
                self.changed[i].clear()
            if self.kept[i] is not None:
                out[f.name] = self.kept[i]
        return out
