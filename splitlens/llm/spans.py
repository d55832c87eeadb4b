"""Marked stretches of a text: (kind, start, end) in code points, end exclusive."""

from __future__ import annotations

import hashlib

Span = tuple[str, int, int]


def listed(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of each span, by start and then in the order of ``kinds``, joined by commas."""
    ordered = sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def parsed(text: str | None) -> list[Span]:
    """The spans of a string that ``listed`` made."""
    parts = (x.split(":") for x in text.split(",")) if text else ()
    return [(kind, int(start), int(end)) for kind, start, end in parts]


def uncovered(spans: list[Span], by: list[Span]) -> list[Span]:
    """The spans that ``by`` doesn't cover from start to end, in order of their start."""
    left, k = [], 0
    taken = sorted((start, end) for _, start, end in by)
    low = high = 0
    for span in sorted(set(spans), key=lambda s: s[1]):
        while k < len(taken) and (taken[k][0] <= span[1] or taken[k][0] <= high):
            low, high = (low if taken[k][0] <= high else taken[k][0]), max(high, taken[k][1])
            k += 1
        if not low <= span[1] < span[2] <= high:
            left.append(span)
    return left


def replaced(text: str, spans: list[Span], by: dict[str, str]) -> str:
    """The text with each span replaced by its kind's entry; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += text[at:start], by[kind]
        at = max(at, end)
    return "".join([*out, text[at:]])
