"""Metric trees over whole-number points, and the assignment of their points to the nearest of some entries.

A tree is built middle-out: about the square root of its points become anchors, each the point farthest from
the anchors before it, and take the points nearest to them. Anchors with many points are divided in the same
way, and balls are joined in pairs, those that need the smallest common ball first. Every ball caches the sum
and the number of its points.

To assign points, a ball inherits the list of entries that may own points of the ball around it, and strikes
those that a nearer entry beats throughout the ball. A ball with one entry left is wholly owned: its cached
sum and number stand for its points. Only in leaves that several entries share are points looked at singly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np

#: Points in a ball that is not divided any more.
LEAF = 48
#: Share of the squared distances by which an entry must be beaten, far above rounding errors.
SLACK = 1e-9


@dataclass
class BallTree:
    """Balls in post-order, so the last is the root; each covers a range of ``points``."""

    points: np.ndarray  # int64, in the order of the leaves
    order: np.ndarray  # int32: the original row of each point
    balls: np.ndarray  # int32: left and right ball (-1 in leaves), first point, end
    sums: np.ndarray  # int64: sum of the ball's points
    radii: np.ndarray  # float64: no point is farther from the ball's mean

    def to_bytes(self) -> dict[str, bytes]:
        return {f.name: getattr(self, f.name).tobytes() for f in fields(self)}

    @staticmethod
    def from_bytes(stored: dict[str, bytes], width: int) -> BallTree:
        read = lambda name, kind, columns: np.frombuffer(stored[name], kind).reshape(-1, columns)
        return BallTree(
            read("points", np.int64, width), read("order", np.int32, 1)[:, 0], read("balls", np.int32, 4),
            read("sums", np.int64, width), read("radii", np.float64, 1)[:, 0],
        )


def anchor_groups(points: np.ndarray) -> list[np.ndarray]:
    """The rows that belong to each anchor; one group if all points are equal."""
    owner, distance = np.zeros(len(points), np.int64), ((points - points[0]) ** 2).sum(1)
    for anchor in range(1, math.isqrt(len(points) - 1) + 1):
        farthest = int(distance.argmax())
        if not distance[farthest]:
            break
        to_new = ((points - points[farthest]) ** 2).sum(1)
        taken = to_new < distance
        owner[taken], distance[taken] = anchor, to_new[taken]
    return [np.flatnonzero(owner == anchor) for anchor in np.unique(owner)]


class _Builder:
    def __init__(self, points: np.ndarray) -> None:
        self.points = points.astype(float)
        self.balls: list[tuple[int, int, np.ndarray | None]] = []
        self.sizes: list[int] = []
        self.means: list[np.ndarray] = []
        self.radii: list[float] = []

    def add(self, left: int, right: int, rows: np.ndarray | None, size: int, mean: np.ndarray, radius: float) -> int:
        self.balls.append((left, right, rows))
        self.sizes.append(size)
        self.means.append(mean)
        self.radii.append(radius)
        return len(self.balls) - 1

    def grow(self, rows: np.ndarray) -> int:
        """The ball of some points, with all balls inside it."""
        groups = anchor_groups(self.points[rows]) if len(rows) > LEAF else []
        if len(groups) > 1:
            return self.join([self.grow(rows[group]) for group in groups])
        mean = self.points[rows].mean(0)
        return self.add(-1, -1, rows, len(rows), mean, math.sqrt(((self.points[rows] - mean) ** 2).sum(1).max()))

    def join(self, balls: list[int]) -> int:
        """Join balls in pairs until one is left."""
        means, radii = np.array([self.means[b] for b in balls]), np.array([self.radii[b] for b in balls])
        spans = np.sqrt(((means[:, None] - means) ** 2).sum(2)) + radii[:, None] + radii
        np.fill_diagonal(spans, np.inf)
        for _ in range(len(balls) - 1):
            a, b = divmod(int(spans.argmin()), len(balls))
            one, other = balls[a], balls[b]
            size = self.sizes[one] + self.sizes[other]
            mean = (means[a] * self.sizes[one] + means[b] * self.sizes[other]) / size
            radius = max(math.dist(mean, means[a]) + radii[a], math.dist(mean, means[b]) + radii[b])
            balls[a] = self.add(one, other, None, size, mean, radius)
            means[a], radii[a] = mean, radius
            spans[b] = spans[:, b] = np.inf
            open_balls = np.isfinite(spans[a])
            spans[a, open_balls] = np.sqrt(((means[open_balls] - mean) ** 2).sum(1)) + radii[open_balls] + radius
            spans[:, a] = spans[a]
        return balls[a] if len(balls) > 1 else balls[0]


def build(points: np.ndarray) -> BallTree:
    """The tree of one or more points (rows of int64)."""
    made = _Builder(points)
    made.grow(np.arange(len(points)))
    count = len(made.balls)
    balls, order, sums = np.full((count, 4), -1, np.int32), np.empty(len(points), np.int32), np.empty((count, points.shape[1]), np.int64)
    balls[-1, 2] = 0
    for ball in reversed(range(count)):
        left, right, rows = made.balls[ball]
        start = balls[ball, 2]
        balls[ball] = left, right, start, start + made.sizes[ball]
        if rows is None:
            balls[left, 2], balls[right, 2] = start, start + made.sizes[left]
        else:
            order[start:start + len(rows)] = rows
    for ball, (left, right, rows) in enumerate(made.balls):
        sums[ball] = sums[left] + sums[right] if rows is None else points[rows].sum(0)
    return BallTree(points[order], order, balls, sums, np.array(made.radii))


def owners(tree: BallTree, entries: np.ndarray) -> Iterator[tuple[int, np.ndarray | int]]:
    """Each undivided ball with its nearest entry: one number if it is wholly owned, else one for each point.

    Equal distances go to the entry that comes first.
    """
    peak = 2 * max(np.abs(tree.points).max(initial=0), np.abs(entries).max(initial=0))
    exact = np.float64 if float(peak) ** 2 * entries.shape[1] < 2**52 else np.int64  # whole floats stay exact so far
    whole, floats = entries.astype(exact), entries.astype(float)
    lengths = (whole**2).sum(1)
    pending = [(len(tree.balls) - 1, np.arange(len(entries)))]
    while pending:
        ball, able = pending.pop()
        left, right, start, end = tree.balls[ball].tolist()
        near = floats[able]
        distance = ((near - tree.sums[ball] / (end - start)) ** 2).sum(1)
        best = int(distance.argmin())
        lead = distance - distance[best] - 2 * tree.radii[ball] * np.sqrt(((near - near[best]) ** 2).sum(1))
        able = able[lead <= SLACK * (distance + tree.radii[ball] ** 2 + 1)]
        if len(able) == 1:
            yield ball, int(able[0])
        elif left < 0:
            yield ball, able[(lengths[able] - 2 * (tree.points[start:end].astype(exact) @ whole[able].T)).argmin(1)]
        else:
            pending += [(left, able), (right, able)]


def totals(tree: BallTree, entries: np.ndarray) -> np.ndarray:
    """For each entry the sum of its points, and their number in a last column."""
    found = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
    for ball, owner in owners(tree, entries):
        start, end = tree.balls[ball, 2:]
        if isinstance(owner, int):
            found[owner, :-1] += tree.sums[ball]
            found[owner, -1] += end - start
        else:
            np.add.at(found[:, :-1], owner, tree.points[start:end])
            np.add.at(found[:, -1], owner, 1)
    return found


def codes(tree: BallTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each original row its nearest entry and the squared distance to it."""
    code, error = np.empty(len(tree.points), np.int64), np.empty(len(tree.points), np.int64)
    for ball, owner in owners(tree, entries):
        start, end = tree.balls[ball, 2:]
        code[tree.order[start:end]] = owner
        error[tree.order[start:end]] = ((tree.points[start:end] - entries[owner]) ** 2).sum(1)
    return code, error
