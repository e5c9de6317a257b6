"""Brute-force reference implementations of the algorithms in plain Python."""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterable, Mapping, Sequence
from datetime import datetime

from snaplake import BREWERIES

Position = tuple[float, float]


def reference_merge(
    stored_rows: Sequence[Mapping], records: Sequence[Mapping], now: datetime
) -> list[dict]:
    """Return the stored rows after upserting a snapshot and soft-deleting the rows missing from it."""
    snapshot = {record["id"]: record for record in records if record["id"] is not None}
    result = []
    for row in stored_rows:
        record, is_live = snapshot.get(row["id"]), row["deleted_at"] is None
        if record is None and is_live:
            result.append({**row, "updated_at": now, "deleted_at": now})
        elif record is not None and (
            not is_live or any(row[name] != record[name] for name in BREWERIES.payload)
        ):
            result.append({**row, **record, "updated_at": now, "deleted_at": None})
        else:
            result.append(dict(row))
    for key in snapshot.keys() - {row["id"] for row in stored_rows}:
        result.append(
            {**snapshot[key], "created_at": now, "updated_at": now, "deleted_at": None}
        )
    return result


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node: dict[Hashable, set] = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def haversine_metres(a: Position, b: Position) -> int:
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    haversine = math.sin((lat_b - lat_a) / 2) ** 2 + lon_term
    return math.floor(2 * 6_371_000 * math.asin(min(1.0, math.sqrt(haversine))) + 0.5)


def find_neighbours_within(
    positions: Mapping[str, Position], radius_metres: int
) -> dict[str, list[tuple[int, str]]]:
    """Map each id to the (distance, id) pairs of its neighbours within the radius, nearest first."""

    def find_neighbours(key: str) -> list[tuple[int, str]]:
        candidates = (
            (haversine_metres(positions[key], positions[other]), other)
            for other in positions
            if other != key
        )
        return sorted(pair for pair in candidates if pair[0] <= radius_metres)

    return {key: find_neighbours(key) for key in positions}


def roc_auc(labelled_scores: Iterable[tuple[bool, float]]) -> float:
    """Return the probability that a positive scores higher than a negative, counting ties as half."""
    scores: dict[bool, list[float]] = {True: [], False: []}
    for label, score in labelled_scores:
        scores[label].append(score)
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in scores[True] for neg in scores[False]
    )
    return u_statistic / (len(scores[True]) * len(scores[False]))
