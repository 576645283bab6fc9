"""Plain-Python models of the join and table semantics, for comparison."""

from __future__ import annotations

from collections import defaultdict

MISSING = object()


def timed(rows):
    """rows: (partition, offset, seconds, key, value); copies collapse; adds effective time."""
    uniq = {(r[0], r[1]): r for r in rows}
    by_part = defaultdict(list)
    for r in uniq.values():
        by_part[r[0]].append(r)
    out = []
    for rs in by_part.values():
        rs.sort(key=lambda r: r[1])
        running = None
        for r in rs:
            running = r[2] if running is None else max(running, r[2])
            out.append(tuple(r) + (running,))
    return out


def join(orders, addresses, joiner=lambda o, a: f"{o} send to {a}"):
    """Rows (partition, offset, key, value) of the stream-table join."""
    events = defaultdict(list)
    for p, o, t, k, v, eff in timed(addresses):
        if k is not None:
            events[k].append((eff, 0, o, v, None))
    for p, o, t, k, v, eff in timed(orders):
        if k is not None:
            events[k].append((eff, 1, o, v, p))
    out = set()
    for k, evs in events.items():
        evs.sort(key=lambda e: (e[0], e[1], e[2]))
        current = MISSING
        for eff, side, off, v, p in evs:
            if side == 0:
                current = v
            elif v is not None and current is not MISSING and current is not None:
                out.add((p, off, k, joiner(v, current)))
    return out


def unmatched(orders, addresses):
    """Rows (partition, offset, reason) of dropped orders."""
    addr = defaultdict(list)
    for p, o, t, k, v, eff in timed(addresses):
        if k is not None:
            addr[k].append((eff, o, v))
    out = set()
    for p, o, t, k, v, eff in timed(orders):
        if k is None:
            out.add((p, o, "null_key"))
            continue
        if v is None:
            out.add((p, o, "null_value"))
            continue
        before = [a for a in addr.get(k, []) if a[0] <= eff]
        if not before:
            out.add((p, o, "no_address"))
        elif max(before)[2] is None:
            out.add((p, o, "deleted"))
    return out


def latest(rows):
    """key -> value of the latest-value table (highest offset wins, null deletes)."""
    best = {}
    for p, o, t, k, v in rows:
        if k is None:
            continue
        if k not in best or (o, p) > best[k][0]:
            best[k] = ((o, p), v)
    return {k: v for k, (_, v) in best.items() if v is not None}
