"""Plain, slow versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np

PLAIN = re.compile(rb"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    """Runs of letters and digits in lower case (ASCII); any other character that isn't ASCII is part of a word too."""
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def repeated_passages(docs: list[tuple[int, str | None]], window: int = 20) -> dict[int, tuple[int, int, str]]:
    """doc_id -> words, removed words, digest of the words left; windows that started earlier go."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        parts = PLAIN.findall((text or "").encode())
        gone = np.zeros(len(parts), bool)
        for i in range(len(parts) - window + 1):
            passage = tuple(parts[i : i + window])
            if passage in seen:
                gone[i : i + window] = True
            seen.add(passage)
        left = b" ".join(p for p, g in zip(parts, gone, strict=True) if not g)
        out[doc_id] = (len(parts), int(gone.sum()), hashlib.sha256(left).hexdigest())
    return out


def repeated_bytes(docs: list[tuple[int, str | None]], window: int = 200) -> dict[int, tuple[int, int, int, str]]:
    """doc_id -> bytes, removed bytes, removed runs, digest of the bytes left; strings that start at two places go."""
    texts = {i: (t or "").encode() for i, t in docs}
    starts = Counter(hash(t[i : i + window]) for t in texts.values() for i in range(len(t) - window + 1))
    out = {}
    for doc_id, t in texts.items():
        steps = np.zeros(len(t) + 1, int)
        for i in range(len(t) - window + 1):
            if starts[hash(t[i : i + window])] > 1:
                steps[i] += 1
                steps[i + window] -= 1
        gone = np.cumsum(steps[:-1]) > 0
        runs = int(np.count_nonzero(np.diff(np.r_[False, gone].astype(int)) == 1))
        out[doc_id] = (len(t), int(gone.sum()), runs, hashlib.sha256(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest())
    return out


def without_repeated_lines(docs: list[tuple[int, str | None]], similarity: float = 0.8, least_words: int = 1) -> dict[int, str]:
    """doc_id -> text without lines that are similar to any earlier line."""
    earlier: list[set[str]] = []
    holders = defaultdict(list)
    out = {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        kept = []
        for line in (text or "").split("\n"):
            own = set(words(line))
            if len(own) >= least_words:
                common = Counter(i for w in own for i in holders[w])
                if not any(n >= similarity * (len(own) + len(earlier[i]) - n) - 1e-9 for i, n in common.items()):
                    kept.append(line)
                for w in own:
                    holders[w].append(len(earlier))
                earlier.append(own)
            else:
                kept.append(line)
        out[doc_id] = "\n".join(kept)
    return out


def shingles(text: str | None, width: int = 5) -> Counter:
    parts = words(text)
    return Counter(tuple(parts[i : i + width]) for i in range(max(1, len(parts) - width + 1))) if parts else Counter()


def near_duplicate_classes(docs: list[tuple[int, str | None]], similarity: float = 0.8) -> dict[int, int]:
    """doc_id -> smallest doc_id of those that links of similar or equal texts tie together."""
    root = {i: i for i, _ in docs}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    bags = [(i, t or "", shingles(t)) for i, t in docs]
    holders = defaultdict(list)
    for n, (i, text, bag) in enumerate(bags):
        near = {m for s in bag for m in holders[s]} | {m for m in range(n) if bags[m][1] == text}
        for m in near:
            j, other_text, other = bags[m]
            common = sum((bag & other).values())
            if text == other_text or common >= similarity * (bag.total() + other.total() - common):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
        for s in bag:
            holders[s].append(n)
    return {i: find(i) for i in root}


def contained_items(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]], threshold: float = 0.8) -> dict[tuple[int, int], float]:
    """(doc_id, item_id) -> share of the item's shingles that the document has, from ``threshold`` on.

    Items of fewer than 5 words have one shingle, of their own length.
    """
    wanted = [(i, set(shingles(t)), min(5, len(words(t)))) for i, t in items]
    out = {}
    for doc_id, text in docs:
        by_width = {width: set(shingles(text, width)) for width in {w for _, _, w in wanted if w}}
        for item_id, item, width in wanted:
            own = by_width.get(width, set())
            if item and len(item & own) >= threshold * len(item) - 1e-12:
                out[doc_id, item_id] = max(out.get((doc_id, item_id), 0), len(item & own) / len(item))
    return out
