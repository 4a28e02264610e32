"""A plain sequential replay of the change feed, used to check the Spark merge."""

from __future__ import annotations

import pandas as pd

RAW = ["show_id", "type", "title", "director", "cast", "country", "date_added",
       "release_year", "rating", "duration", "listed_in", "description"]


def _clean(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and v != v:
        return None
    return v


def replay(records: pd.DataFrame, updates: pd.DataFrame, before=None):
    """Rows (tuple of raw values + last_changed_at) after applying every event in order."""
    state: dict[str, tuple[set, object]] = {}
    for rec in records[RAW].itertuples(index=False, name=None):
        rec = tuple(_clean(v) for v in rec)
        rows, _ = state.setdefault(rec[0], (set(), None))
        rows.add(rec[1:])
    ev = updates.drop_duplicates("change_id")
    if before is not None:
        ev = ev[ev["changed_at"] < pd.Timestamp(before)]
    ev = ev.sort_values(["changed_at", "change_id"])
    for e in ev.to_dict("records"):
        sid, op = e["show_id"], e["op"]
        if op == "upsert":
            state[sid] = ({tuple(_clean(e[c]) for c in RAW[1:])}, e["changed_at"])
        elif op == "delete":
            state.pop(sid, None)
        elif op == "rekey":
            new = _clean(e["new_show_id"])
            if sid in state and new is not None:
                state[new] = state.pop(sid)
    out = []
    for sid, (rows, last) in state.items():
        for r in rows:
            out.append((sid,) + r + (last,))
    return out
