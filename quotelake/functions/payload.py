"""Reading provider payloads: top-level JSON object entries with their source text.

Spark's JSON functions collapse repeated keys and re-render numbers, while the
snapshot rules need every key occurrence, in order, with numbers as written.
`object_entries` is the small per-row helper that does this; Spark calls it in
Arrow batches (see `quotelake.operators.payloads`).
"""

from __future__ import annotations

import json

_WS = " \t\n\r"

KIND_NULL = "null"
KIND_TEXT = "text"
KIND_NUMBER = "number"
KIND_OTHER = "other"


def _skip(s: str, i: int) -> int:
    n = len(s)
    while i < n and s[i] in _WS:
        i += 1
    return i


def object_entries(text: str | None) -> list[tuple[str, str | None, str]] | None:
    """Entries of a JSON object as (key, value text, kind), in source order.

    Returns None when `text` is not one JSON object. Bare NaN and Infinity tokens
    are accepted as numbers. A string value gives its unescaped content; numbers,
    true and false give their source text; null gives None; arrays and objects
    give their JSON source text. Repeated keys yield one entry per occurrence.
    """
    if text is None:
        return None
    s = text
    decode = json.JSONDecoder().raw_decode
    try:
        i = _skip(s, 0)
        if i >= len(s) or s[i] != "{":
            return None
        i = _skip(s, i + 1)
        out: list[tuple[str, str | None, str]] = []
        if i < len(s) and s[i] == "}":
            return out if _skip(s, i + 1) == len(s) else None
        while True:
            if i >= len(s) or s[i] != '"':
                return None
            key, i = json.decoder.scanstring(s, i + 1)
            i = _skip(s, i)
            if i >= len(s) or s[i] != ":":
                return None
            i = _skip(s, i + 1)
            value, end = decode(s, i)
            if value is None:
                out.append((key, None, KIND_NULL))
            elif isinstance(value, str):
                out.append((key, value, KIND_TEXT))
            elif isinstance(value, bool):
                out.append((key, s[i:end], KIND_OTHER))
            elif isinstance(value, (int, float)):
                out.append((key, s[i:end], KIND_NUMBER))
            else:
                out.append((key, s[i:end], KIND_OTHER))
            i = _skip(s, end)
            if i < len(s) and s[i] == ",":
                i = _skip(s, i + 1)
                continue
            if i < len(s) and s[i] == "}":
                return out if _skip(s, i + 1) == len(s) else None
            return None
    except (ValueError, IndexError, RecursionError):  # text nested too deeply to read is no usable payload either
        return None


def last_values(entries: list[tuple[str, str | None, str]] | None, names: list[str]) -> tuple:
    """Value text of each name, the last occurrence winning even when it is null."""
    found: dict[str, str | None] = {}
    for key, value, _kind in entries or ():
        found[key] = value
    return tuple(found.get(n) for n in names)
