"""Ordered walks over schemaless JSON documents.

These are small per-document helpers.  They run inside Arrow-batched UDFs
(see ``corpusflow.operators.surveys`` and ``corpusflow.operators.dashboards``),
one document per call, and return arrays whose element order is the walk order.
Everything after the walk -- numbering, punctuation, deduplication, summaries,
assembly, joins -- is done by Spark expressions.
"""

from __future__ import annotations

import json
import re
import sys

# Survey subtrees that never hold indexable text, as root-anchored key paths
# (array positions add no path step).
SURVEY_EXCLUDED_PATHS = frozenset({
    ("design", "description"),
    ("design", "calculations"),
    ("design", "localizedStrings"),
    ("dashboard",),
})
DEFAULT_LANGUAGE = "fr"
# Keys visited first in a survey object, in this order.
SURVEY_FIRST_KEYS = ("name", "text")


# Python frames a walk may use: several per level of nesting, for documents as
# deep as Spark's own JSON parser takes (1,000 levels).
WALK_FRAMES = 10_000
_SURROGATE_ESCAPE = re.compile(r"\\u[dD][89a-fA-F]")


def _reject_constant(name):
    raise ValueError(f"{name} is not JSON")


def load_object(text):
    """Parse text that must be one JSON object; None otherwise.

    Half of a surrogate pair (an emoji cut in two) cannot be stored as UTF-8,
    so it becomes '?', as Spark's own parser has it."""
    if text is None:
        return None
    sys.setrecursionlimit(max(sys.getrecursionlimit(), WALK_FRAMES))
    try:
        value = json.loads(text, parse_constant=_reject_constant)
        if _SURROGATE_ESCAPE.search(text):
            plain = json.dumps(value, ensure_ascii=False).encode("utf-8", "replace")
            value = json.loads(plain)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def json_text(value):
    """A JSON value as text: strings as themselves, others compact JSON, null as None."""
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _json_type(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def survey_base_language(doc: dict) -> str:
    """``design.name._base`` when it is a string, else 'fr'."""
    design = doc.get("design")
    name = design.get("name") if isinstance(design, dict) else None
    base = name.get("_base") if isinstance(name, dict) else None
    return base if isinstance(base, str) else DEFAULT_LANGUAGE


def survey_walkable(doc) -> bool:
    """A survey can be walked when it is an object whose design.name, if
    present (even as null), is an object."""
    if not isinstance(doc, dict):
        return False
    design = doc.get("design")
    if isinstance(design, dict) and "name" in design:
        return isinstance(design["name"], dict)
    return True


def _ordered_items(obj: dict):
    """(position, key, value): 'name' first, then 'text', then source order."""
    keys = list(obj.keys())
    for pos, key in enumerate(SURVEY_FIRST_KEYS):
        if key in obj:
            yield pos - len(SURVEY_FIRST_KEYS), key, obj[key]
    for pos, key in enumerate(keys):
        if key not in SURVEY_FIRST_KEYS:
            yield pos, key, obj[key]


def walk_survey(doc: dict, base: str | None = None, nodes: bool = False, languages: tuple[str, ...] = ()) -> list:
    """What ``survey_steps`` finds in a survey document, as a list."""
    return list(survey_steps(doc, base, nodes, languages))


def survey_steps(doc: dict, base: str | None = None, nodes: bool = False, languages: tuple[str, ...] = ()):
    """Depth-first walk of a survey document.

    Objects whose ``disabled`` is truthy are skipped with their subtree, root
    included, as are the excluded paths.  With ``nodes`` every visited node is
    yielded as ``(ord, path, key, type, value)``; otherwise only the strings
    stored under the base-language key, in walk order, each as ``(text,
    translations)`` if ``languages`` are given: what stands under their keys in
    the same object, None where that is no string.
    """
    if base is None:
        base = survey_base_language(doc)
    # Explicit stack instead of recursion: deep documents must not overflow.
    stack = [(doc, (), (), None)]
    while stack:
        value, path, ord_, key = stack.pop()
        if isinstance(value, dict):
            if value.get("disabled"):
                continue
            if nodes and key is not None:
                yield list(ord_), ".".join(path), key, "object", None
            children = []
            for pos, child_key, child in _ordered_items(value):
                child_path = path + (child_key,)
                if child_path in SURVEY_EXCLUDED_PATHS:
                    continue
                if child_key == base and isinstance(child, str):
                    if languages:
                        others = [value.get(x) for x in languages]
                        child = (child, [x if isinstance(x, str) else None for x in others])
                    children.append(("leaf", child, child_path, ord_ + (pos,), child_key))
                else:
                    children.append(("node", child, child_path, ord_ + (pos,), child_key))
            for kind, child, child_path, child_ord, child_key in reversed(children):
                if kind == "leaf":
                    stack.append((_Leaf(child), child_path, child_ord, child_key))
                else:
                    stack.append((child, child_path, child_ord, child_key))
        elif isinstance(value, _Leaf):
            if nodes:
                yield list(ord_), ".".join(path), key, "string", value.text
            else:
                yield value.text
        elif isinstance(value, list):
            if nodes and key is not None:
                yield list(ord_), ".".join(path), key, "array", None
            for pos in range(len(value) - 1, -1, -1):
                stack.append((value[pos], path, ord_ + (pos,), key))
        elif nodes:
            yield list(ord_), ".".join(path), key, _json_type(value), json_text(value)


class _Leaf:
    """A base-language string found during the walk."""

    __slots__ = ("text",)

    def __init__(self, text: str):
        self.text = text


# --- dashboards -----------------------------------------------------------

def rich_text(value) -> list:
    """Strings of a rich-text value, following only ``items`` links.

    A list holding any object yields the rich text of each object's ``items``
    (sibling strings dropped, ``expr`` objects followed too); a list of only
    strings yields those strings; an object of type ``expr`` yields nothing,
    any other object the rich text of its ``items``.
    """
    out: list = []
    stack = [(value, False)]
    while stack:
        v, from_list = stack.pop()
        if isinstance(v, list):
            if any(isinstance(e, dict) for e in v):
                for e in reversed(v):
                    if isinstance(e, dict):
                        stack.append((e.get("items"), True))
            elif all(isinstance(e, str) for e in v):
                out.extend(v)
        elif isinstance(v, dict):
            if v.get("type") == "expr":
                continue
            stack.append((v.get("items"), False))
    return out


def _get(obj, *path):
    for key in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(key)
    return obj


def _strings(*values) -> list:
    return [v for v in values if isinstance(v, str)]


def widget_own(block: dict):
    """(texts, legends, visual type) a block contributes by itself."""
    design = block.get("design")
    if not isinstance(design, dict):
        design = {}
    wtype = block.get("widgetType")
    texts: list = []
    legends: list = []
    visual = None
    if wtype == "Text":
        texts = rich_text(design.get("items"))
    elif wtype in ("PivotChart", "LayeredChart"):
        texts = rich_text(_get(design, "header", "items")) + rich_text(_get(design, "footer", "items"))
        legends = _strings(design.get("yAxisLabelText"))
        if wtype == "PivotChart":
            visual = "pivot table"
        else:
            layers = design.get("layers")
            if isinstance(layers, list):
                legends += _strings(*(_get(layer, "name") for layer in layers))
            kind = design.get("type")
            if isinstance(kind, str) and kind.strip():
                visual = kind.strip()
    elif wtype == "TableChart":
        title = design.get("titleText")
        texts = [title] if isinstance(title, str) else (rich_text(title) if isinstance(title, dict) else [])
        legends = _strings(design.get("yAxisLabelText"))
        visual = "table"
    elif wtype == "Map":
        views = design.get("layerViews")
        if isinstance(views, list):
            legends = _strings(*(_get(view, "name") for view in views))
        visual = "map"
    return texts, legends, visual


def dashboard_type_tabs(doc: dict) -> list[tuple]:
    """``(tab, name, blocks)`` of each tab of type 'dashboard', values as parsed."""
    tabs = _get(doc, "design", "tabs")
    return [(n, tab.get("name"), _get(tab, "design", "items", "blocks"))
            for n, tab in enumerate(tabs if isinstance(tabs, list) else ())
            if isinstance(tab, dict) and tab.get("type") == "dashboard"]


def walk_dashboard(doc: dict):
    """Tabs, blocks, legends and visual types of one dashboard document.

    Returns ``(tabs, blocks, legends, visuals)``:

    * tabs: ``(tab, name, texts)`` for each dashboard tab: its name if that is
      a string, and its widget texts children first;
    * blocks: ``(tab, pos, depth, widget_type, rich)`` for every block object,
      parent first;
    * legends: children first over the whole dashboard;
    * visuals: parent first over the whole dashboard.
    """
    tabs_out, blocks_out, legends, visuals = [], [], [], []
    for tab_no, name, blocks in dashboard_type_tabs(doc):
        texts: list = []
        # Post-order walk with an explicit stack: (blocks list, position, path).
        # Each frame is visited twice: 'enter' emits parent-first facts and
        # pushes children, 'leave' emits children-first facts.
        stack = [("list", blocks, ())]
        while stack:
            frame = stack.pop()
            if frame[0] == "list":
                _, items, path = frame
                if not isinstance(items, list):
                    continue
                for pos in range(len(items) - 1, -1, -1):
                    if isinstance(items[pos], dict):
                        stack.append(("enter", items[pos], path + (pos,)))
            elif frame[0] == "enter":
                _, block, path = frame
                own_texts, own_legends, visual = widget_own(block)
                wtype = block.get("widgetType")
                blocks_out.append((tab_no, list(path), len(path) - 1,
                                   wtype if isinstance(wtype, str) else None,
                                   own_texts if wtype == "Text" else []))
                if visual is not None:
                    visuals.append(visual)
                stack.append(("leave", own_texts, own_legends))
                stack.append(("list", block.get("blocks"), path))
            else:
                _, own_texts, own_legends = frame
                texts.extend(own_texts)
                legends.extend(own_legends)
        tabs_out.append((tab_no, name if isinstance(name, str) else None, texts))
    return tabs_out, blocks_out, legends, visuals
