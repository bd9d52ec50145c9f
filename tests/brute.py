"""Plain recursive restatements of the survey and dashboard walks, written
straight from the rules, to check the jobs against."""

import json

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0                　"
EXCLUDED = {"design.description", "design.calculations", "design.localizedStrings", "dashboard"}


def punct(s):
    s = s.strip(WS)
    if not s or s.startswith(("Legendes :", "Légendes :", "Type de visuels :")) or s.endswith((":", ".", "!", "?", "…")):
        return s
    return s + "."


def load(text):
    try:
        v = json.loads(text)
    except Exception:
        return None
    return v if isinstance(v, dict) else None


def survey_strings(doc):
    design = doc.get("design")
    name = design.get("name") if isinstance(design, dict) else None
    if isinstance(design, dict) and "name" in design and not isinstance(name, dict):
        return None
    base = name.get("_base") if isinstance(name, dict) else None
    base = base if isinstance(base, str) else "fr"
    out = []

    def visit(v, path):
        if isinstance(v, dict):
            if v.get("disabled"):
                return
            keys = [k for k in ("name", "text") if k in v] + [k for k in v if k not in ("name", "text")]
            for k in keys:
                p = f"{path}.{k}" if path else k
                if p in EXCLUDED:
                    continue
                if k == base and isinstance(v[k], str):
                    out.append(v[k])
                else:
                    visit(v[k], p)
        elif isinstance(v, list):
            for e in v:
                visit(e, path)

    visit(doc, "")
    return out


def survey_text(doc_text):
    doc = load(doc_text)
    if doc is None:
        return None
    strings = survey_strings(doc)
    if strings is None:
        return None
    kept = [p for p in (punct(s) for s in strings) if p]
    return " ".join(kept).replace("\n", " ") if kept else None


def rich(v):
    if isinstance(v, dict):
        return [] if v.get("type") == "expr" else rich(v.get("items"))
    if isinstance(v, list):
        if any(isinstance(e, dict) for e in v):
            return [s for e in v if isinstance(e, dict) for s in rich(e.get("items"))]
        if all(isinstance(e, str) for e in v):
            return list(v)
    return []


def dashboard_text(doc_text):
    doc = load(doc_text)
    if doc is None:
        return None
    design = doc.get("design") if isinstance(doc.get("design"), dict) else {}
    tabs = design.get("tabs") if isinstance(design.get("tabs"), list) else []
    frags, legends, visuals = [], [], []

    def g(o, *ks):
        for k in ks:
            o = o.get(k) if isinstance(o, dict) else None
        return o

    def blocks(lst):
        for b in lst if isinstance(lst, list) else []:
            if not isinstance(b, dict):
                continue
            d = b.get("design") if isinstance(b.get("design"), dict) else {}
            w = b.get("widgetType")
            if w == "PivotChart":
                visuals.append("pivot table")
            elif w == "LayeredChart" and isinstance(d.get("type"), str) and d["type"].strip(WS):
                visuals.append(d["type"].strip(WS))
            elif w == "TableChart":
                visuals.append("table")
            elif w == "Map":
                visuals.append("map")
            blocks(b.get("blocks"))
            if w == "Text":
                frags.extend(rich(d.get("items")))
            elif w in ("PivotChart", "LayeredChart"):
                frags.extend(rich(g(d, "header", "items")) + rich(g(d, "footer", "items")))
            elif w == "TableChart":
                t = d.get("titleText")
                frags.extend([t] if isinstance(t, str) else rich(t) if isinstance(t, dict) else [])
            if w in ("PivotChart", "LayeredChart", "TableChart") and isinstance(d.get("yAxisLabelText"), str):
                legends.append(d["yAxisLabelText"])
            if w == "LayeredChart" and isinstance(d.get("layers"), list):
                legends.extend(x["name"] for x in d["layers"] if isinstance(x, dict) and isinstance(x.get("name"), str))
            if w == "Map" and isinstance(d.get("layerViews"), list):
                legends.extend(x["name"] for x in d["layerViews"] if isinstance(x, dict) and isinstance(x.get("name"), str))

    for tab in tabs:
        if isinstance(tab, dict) and tab.get("type") == "dashboard":
            if isinstance(tab.get("name"), str):
                frags.append(tab["name"])
            blocks(g(tab, "design", "items", "blocks"))
    seen = []
    for s in (x.strip(WS) for x in legends):
        if s and s not in seen:
            seen.append(s)
    if seen:
        frags.append("Legendes : " + " ; ".join(seen))
    vseen = []
    for v in visuals:
        if v not in vseen:
            vseen.append(v)
    if vseen:
        frags.append("Type de visuels : " + " ; ".join(vseen))
    if not frags:
        return None
    return " ".join(punct(f) for f in frags).replace("\n", " ")
