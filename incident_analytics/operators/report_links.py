"""Linking like reports within one block of space and time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from incident_analytics.functions.geo import EARTH_RADIUS_KM

#: Pairs of reports compared at once.
_AT_ONCE = 1 << 20


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each ``a`` and ``b``; ``root`` has the least member of everyone's group."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def _counted(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``counts[i]`` numbers from ``starts[i]`` on for each i: the i's and the numbers."""
    of = np.repeat(np.arange(len(counts)), counts)
    return of, np.arange(len(of)) + (starts - np.cumsum(counts) + counts)[of]


def _plane(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Points of one neighbourhood, in km on the plane that touches the Earth there."""
    points = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    up = points.mean(axis=0)
    east = np.cross(up, np.eye(3)[np.abs(up).argmin()])
    north = np.cross(up, east)
    return points @ np.stack([east / np.linalg.norm(east), north / np.linalg.norm(north)], axis=1) * EARTH_RADIUS_KM


def link_reports(reports: pa.Table, within_km: float, within_days: int) -> pa.Table:
    """``dr_no, crime_code, part`` of the reports with a link to another: those
    linked, directly or through others, have the least report number as part.

    Links join reports of one crime code with two of the space-separated
    ``codes`` in common, at most ``within_km`` and ``within_days`` apart.
    Each report stands once for every two of its codes, ordered by crime, codes,
    square and day.  Squares are so small that all in one are near enough;
    neighbouring squares are compared where they aren't linked yet.
    """
    reports = reports.sort_by("dr_no").combine_chunks()
    number, crime, lat, lon, day = (reports[c].to_numpy() for c in ("dr_no", "crm_cd", "lat", "lon", "day"))
    root, lat, lon = np.arange(len(number)), np.radians(lat), np.radians(lon)
    lists = pc.split_pattern(reports["codes"], " ").combine_chunks()
    code = lists.flatten().dictionary_encode()
    crimes, codes = np.unique(crime, return_inverse=True)[1], code.indices.to_numpy()
    report = np.repeat(root, lists.value_lengths().to_numpy())
    following = np.arange(1, len(report) + 1)
    first, second = _counted(following, np.searchsorted(report, report, "right") - following)
    report = report[first]

    plane = _plane(lat, lon)
    square = ((plane - plane.min(axis=0)) / (0.9 * within_km / np.sqrt(2))).astype(np.int64)
    # Room between rows of squares and between squares, so that none runs into the next.
    height, days = square[:, 1].max() + 3, np.ptp(day) + 2 * within_days + 1
    width = square[:, 0].max() + 3
    place = ((crimes * width + square[:, 0]) * height + square[:, 1]) * days + day - day.min()
    places = (crimes.max() + 1) * width * height * days
    at = (codes[first].astype(np.int64) * len(code.dictionary) + codes[second]) * places + place[report]
    spot = np.unique(lat + 1j * lon, return_inverse=True)[1]
    order = np.lexsort((spot[report], at))
    at, report = at[order], report[order]

    near = np.flatnonzero(np.diff(at) <= within_days)
    _join(root, report[near], report[near + 1])
    # Of those linked, one for each spot and day is enough to compare.
    other = np.append(True, (np.diff(at) != 0) | (np.diff(spot[report]) != 0))[:len(at)]
    at, report = at[other], report[other]
    limit = np.sin(within_km / (2 * EARTH_RADIUS_KM)) ** 2

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        h = np.sin((lat[b] - lat[a]) / 2) ** 2 + np.cos(lat[a]) * np.cos(lat[b]) * np.sin((lon[b] - lon[a]) / 2) ** 2
        _join(root, a[h <= limit], b[h <= limit])

    for across, up in [(0, 1), (0, 2), *((x, y) for x in (1, 2) for y in range(-2, 3))]:
        there = at + (across * height + up) * days
        low, high = np.searchsorted(at, there - within_days), np.searchsorted(at, there + within_days, "right")
        own = np.flatnonzero(low < high)

        def apart(own: np.ndarray) -> np.ndarray:
            # Days without a gap are linked, and there is one gap at most: the first and last tell of all.
            mine = root[report[own]]
            return own[(mine != root[report[low[own]]]) | (mine != root[report[high[own] - 1]])]

        own = apart(own)
        compare(report[own], report[(low[own] + high[own]) // 2])
        own = apart(own)
        while len(own):
            n = max(1, np.searchsorted(np.cumsum(high[own] - low[own]), _AT_ONCE))
            of, other = _counted(low[own[:n]], (high - low)[own[:n]])
            compare(report[own[:n]][of], report[other])
            own = apart(own[n:])
    linked = np.bincount(root, minlength=len(root))[root] > 1
    return pa.table({"dr_no": number[linked], "crime_code": crime[linked], "part": number[root[linked]]})
