"""Split text holding concatenated JSON objects (``{...}{...}``)."""

from __future__ import annotations


def split_concatenated(line: str) -> list[str]:
    """Cut ``line`` between a ``}`` and the next ``{`` wherever that boundary
    lies outside a JSON string; white space between objects is dropped.

    Pieces are trimmed and empty pieces dropped; they are not validated, so a
    truncated last object is returned as it is.
    """
    pieces = []
    start = 0
    depth_in_string = False
    escaped = False
    i, n = 0, len(line)
    while i < n:
        ch = line[i]
        if depth_in_string:
            if escaped:
                escaped = False
            elif ch == "\\":
                escaped = True
            elif ch == '"':
                depth_in_string = False
        elif ch == '"':
            depth_in_string = True
        elif ch == "}":
            j = i + 1
            while j < n and line[j].isspace():
                j += 1
            if j < n and line[j] == "{":
                pieces.append(line[start:i + 1])
                start = j
                i = j
                continue
        i += 1
    pieces.append(line[start:])
    return [p.strip() for p in pieces if p.strip()]
