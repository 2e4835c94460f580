"""Plain versions of the corpus operators for small inputs, written without their methods."""

from __future__ import annotations

import re

import numpy as np
import xxhash


def simhash(text: str | None, width: int = 3) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fingerprints: list[tuple[int, int]], max_bits: int) -> dict[int, int]:
    """Smallest reachable id of each id, for (id, fingerprint) rows."""
    label = {i: i for i, _ in fingerprints}
    changed = True
    while changed:
        changed = False
        for i, a in fingerprints:
            for j, b in fingerprints:
                if (a ^ b).bit_count() <= max_bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def licence_places(text: str | None, phrases: dict[str, str]) -> tuple[int, list[tuple[int, str]]]:
    """Number of words, and (start, label) of every phrase."""
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    found = []
    for phrase, label in phrases.items():
        key = phrase.encode().split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(key)] == key]
    return len(words), sorted(found)


def luhn(digits: list[int]) -> bool:
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(odd) + sum(2 * d - 9 * (d > 4) for d in even)) % 10 == 0


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Spans of the four checked kinds, straight from their patterns."""
    def digits(s: str) -> list[int]:
        return [int(c) for c in s if c in "0123456789"]

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [(k, *m.span()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text or "") if ok(m[0])]


def nearest(ids: list[int], vectors: np.ndarray, query: int, k: int) -> list[int]:
    """Ids of the k rows nearest to row number ``query`` by cosine."""
    v = np.asarray(vectors, dtype=np.float64)
    cos = [float(v[i] @ v[query] / np.linalg.norm(v[i]) / np.linalg.norm(v[query])) for i in range(len(v))]
    others = sorted((-round(c, 12), i) for n, (c, i) in enumerate(zip(cos, ids)) if n != query)
    return [i for _, i in others[:k]]
