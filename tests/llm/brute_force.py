"""Brute-force reference implementations of the corpus operators, using all-pairs comparison."""

import base64
import hashlib
import re
from itertools import combinations


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_near_duplicates(rows: list[tuple], threshold_pct: int) -> list[dict]:
    shingle_sets = [
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    component_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        intersection_size = len(left & right)
        if intersection_size and 100 * intersection_size >= threshold_pct * (
            len(left) + len(right) - intersection_size
        ):
            min_id, max_id = sorted([component_ids[left_id], component_ids[right_id]])
            component_ids = {
                doc: min_id if component_id == max_id else component_id
                for doc, component_id in component_ids.items()
            }
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(doc_shingles),
            "component_id": component_ids[doc_id],
            "kept": component_ids[doc_id] == doc_id,
        }
        for doc_id, doc_shingles in shingle_sets
    ]


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_contamination(
    rows: list[tuple], benchmark_items: list[tuple], ngram_size: int, slop: int = 0
) -> list[dict]:
    ngrams_by_first_term = {}
    for item_id, text in benchmark_items:
        tokens = terms(text)
        for i in range(max(len(tokens) - ngram_size + 1, 1) if tokens else 0):
            ngrams_by_first_term.setdefault(tokens[i], []).append(
                (item_id, tokens[i : i + ngram_size])
            )
    report = []
    for doc_id, text in rows:
        tokens = terms(text)
        matched_positions = set()
        matched_item_ids = set()
        for start, term in enumerate(tokens):
            for item_id, ngram in ngrams_by_first_term.get(term, ()):
                lookahead = enumerate(tokens[start : start + len(ngram) + slop], start)
                positions = [
                    next((i for i, token in lookahead if token == expected), None)
                    for expected in ngram
                ]
                if None not in positions:
                    matched_positions.update(range(start, positions[-1] + 1))
                    matched_item_ids.add(item_id)
        report.append(
            {
                "doc_id": doc_id,
                "n_words": len(tokens),
                "n_hit": len(matched_positions),
                "item_ids": sorted(map(str, matched_item_ids - {None})),
                "contaminated": bool(matched_positions),
            }
        )
    return [row for row in report if row["doc_id"] is not None]
