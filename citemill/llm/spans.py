"""Utilities for text spans, represented as (start, end) with an exclusive end."""

from __future__ import annotations

from collections.abc import Iterable
from typing import AnyStr


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ``spans`` and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def split_around_spans(text: AnyStr, spans: list[tuple[int, int]]) -> list[AnyStr]:
    """Return the parts of ``text`` before, between and after the sorted, disjoint ``spans``."""
    bounds = [0, *[bound for span in spans for bound in span], len(text)]
    return [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
