"""Row-by-row Python statements of the text rules, to compare the operators with."""

from __future__ import annotations

import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    tokens = WORD.findall(text)
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    runs = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(5)}
    return len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered)


def url_verdict(url: str | None, rules) -> tuple[str, str, str | None, str]:
    """host, path, rule and verdict; the longest fitting rule wins."""
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [
        (len(h + p), len(h), verdict, h + p)
        for h, p, verdict in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fitting, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]
