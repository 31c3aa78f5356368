"""Plain-Python restatements of the rules, used as test oracles.

They work on lists in one process and are written for clarity, not speed;
they share no code with the library.
"""

from __future__ import annotations

import re

WILD = "<*>"


def split_ws(text):
    """Python's own white-space split, the definition of a token."""
    return [] if text is None else text.split()


def strip_header(line):
    """Message of a line: trailing white space removed, text after the first ': '."""
    head, sep, tail = line.rstrip().partition(": ")
    return tail if sep else ""


def mine(messages, seqs=None, similarity=0.4, max_routes=100, groups=None):
    """Serial miner: returns dicts with seq, change_type, cluster_key,
    cluster_size, template, n_tokens, route for each message in order."""
    seqs = list(seqs) if seqs is not None else list(range(1, len(messages) + 1))
    groups = list(groups) if groups is not None else [None] * len(messages)
    routes = {}
    clusters = {}
    out = []
    for seq, msg, g in zip(seqs, messages, groups):
        toks = split_ws(msg)
        n = len(toks)
        if n == 0:
            route = ""
        else:
            first = toks[0]
            seen = routes.setdefault((g, n), [])
            if re.search("[0-9]", first) or first == WILD:
                route = WILD
            elif first in seen:
                route = first
            elif len(seen) < max_routes:
                seen.append(first)
                route = first
            else:
                route = WILD
        leaf = clusters.setdefault((g, n, route), [])
        scored = []
        for c in leaf:
            same = sum(1 for a, b in zip(c["tpl"], toks) if a == b and a != WILD)
            scored.append((1.0 if n == 0 else same / n, -c["key"], c))
        best = max(scored, key=lambda x: (x[0], x[1])) if scored else None
        if best is not None and best[0] >= similarity:
            c = best[2]
            new = [a if a == b else WILD for a, b in zip(c["tpl"], toks)]
            kind = "cluster_template_changed" if new != c["tpl"] else "none"
            c["tpl"] = new
            c["size"] += 1
        else:
            c = {"key": seq, "tpl": list(toks), "size": 1}
            leaf.append(c)
            kind = "cluster_created"
        out.append({"seq": seq, "change_type": kind, "cluster_key": c["key"],
                    "cluster_size": c["size"], "template": " ".join(c["tpl"]),
                    "n_tokens": n, "route": route, "group": g})
    return out


_BRACKET = re.compile(r"(?s)([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) "
                      r"([^ ]+) \[([^\]]*)\] ([^ ]+):(?: (.*))?\Z")
_KV = re.compile(r"(?s)ts=([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z) "
                 r"level=([^ ]+) logger=([^ ]+) msg=\"(.*)\Z")


def parse_header(line):
    """(format, level, thread, logger, message) by full regex matches."""
    s = line.rstrip()
    m = _BRACKET.match(s)
    if m:
        return ("bracket", m.group(2), m.group(3), m.group(4), m.group(5) or "")
    m = _KV.match(s)
    if m:
        msg = m.group(4)
        return ("kv", m.group(2).upper(), None, m.group(3), msg[:-1] if msg.endswith('"') else msg)
    return (None, None, None, None, None)
