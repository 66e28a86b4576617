"""Per-group step of the daily screen replay, run inside Spark tasks (``mapInPandas``).

Each input row is one (date, symbol) group with its counts by code and
arrival day -- a handful of entries -- so a task replays many groups per
Arrow batch in plain Python.
"""

from __future__ import annotations

import pandas as pd

EMIT_COLUMNS = ["date", "symbol", "acquired_or_disposed", "emit_day"]


def replay_group(date, symbol, entries, k: int, min_count: int) -> list[tuple]:
    """Replay one (date, symbol) group day by day.

    ``entries`` are (code, arrival_day, rows, liquid) counts. State per code:
    rows arrived, liquid rows arrived, liquid rows already emitted. On each
    arrival day the screen sees the arrived rows not yet emitted; when the
    day's ratio passes (``d == 0`` or ``200000*a > k*(a+d)``), every code with
    at least ``min_count`` such rows emits its pending liquid rows.
    """
    by_day: dict = {}
    for code, day, rows, liq in entries:
        by_day.setdefault(day, []).append((code, int(rows), int(liq)))
    arrived: dict = {}
    liquid: dict = {}
    emitted: dict = {}
    out = []
    for day in sorted(by_day):
        for code, rows, liq in by_day[day]:
            arrived[code] = arrived.get(code, 0) + rows
            liquid[code] = liquid.get(code, 0) + liq
            emitted.setdefault(code, 0)
        live = {c: arrived[c] - emitted[c] for c in arrived}
        a, d = live.get("A", 0), live.get("D", 0)
        if not (d == 0 or 200_000 * a > k * (a + d)):
            continue
        for code, n in live.items():
            if n >= min_count and liquid[code] > emitted[code]:
                out.append((date, symbol, code, day))
                emitted[code] = liquid[code]
    return out


def replay_batches(batches, k: int, min_count: int):
    """``mapInPandas`` body: rows of (date, symbol, entries) in, emission rows out."""
    for pdf in batches:
        out = []
        for date, symbol, entries in zip(pdf["date"], pdf["symbol"], pdf["entries"]):
            rows = [(e["acquired_or_disposed"], e["arrival_day"], e["rows"], e["liquid"]) for e in entries]
            out.extend(replay_group(date, symbol, rows, k, min_count))
        yield pd.DataFrame(out, columns=EMIT_COLUMNS)
