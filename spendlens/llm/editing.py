"""Span-based text replacement."""

from __future__ import annotations

import pyarrow as pa


def replace_spans(texts: pa.Array, spans: pa.Array, replacement: str) -> pa.Array:
    """Replace the ``start, end`` code point spans in each text, returning null for texts with no spans.

    Adjacent or overlapping spans are merged and replaced once. Runtime is linear in the text length,
    regardless of the number of spans.
    """
    rows = zip(texts, spans.to_pylist())
    edited = [
        (
            replacement.join(_split_around_spans(text.as_py(), row_spans))
            if row_spans
            else None
        )
        for text, row_spans in rows
    ]
    return pa.array(edited, pa.string())


def _split_around_spans(text: str, spans: list[dict[str, int]]) -> list[str]:
    """Return the parts of ``text`` before, between and after the merged spans."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        if span["start"] > cursor or not parts:
            parts.append(text[cursor : span["start"]])
        cursor = max(cursor, span["end"])
    return [*parts, text[cursor:]]
