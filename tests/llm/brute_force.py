"""Brute-force reference implementations that compute the expected output of the operators."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations, groupby

from tests.llm.corpora import Document


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def duplicate_window_masks(
    docs: Sequence[tuple[int, Sequence]], width: int
) -> list[list[bool]]:
    """Return one mask per document, flagging tokens in any window that also occurs in a document with a lower ID."""
    min_id_by_window = {}
    for doc_id, tokens in sorted(docs, key=lambda doc: doc[0]):
        for start in range(len(tokens) - width + 1):
            min_id_by_window.setdefault(tokens[start : start + width], doc_id)
    masks = []
    for doc_id, tokens in docs:
        mask = [False] * len(tokens)
        for start in range(len(tokens) - width + 1):
            if min_id_by_window[tokens[start : start + width]] < doc_id:
                mask[start : start + width] = [True] * width
        masks.append(mask)
    return masks


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    spans, position = [], 0
    for flag, run in groupby(mask):
        length = len(list(run))
        if flag:
            spans.append((position, position + length))
        position += length
    return spans


def exact_duplicate_groups(docs: Sequence[Document]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups["".join(words(text))].append((-len(text or ""), doc_id))
    return [
        (
            doc_id,
            min(members)[1],
            len(members),
            doc_id == min(members)[1],
            sha256(normalized_text),
        )
        for normalized_text, members in groups.items()
        for _, doc_id in members
    ]


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = tuple(words(lower_ascii(text)))
    return {
        tokens[start : start + width]
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def near_duplicate_groups(
    docs: Sequence[Document], threshold_percent: int
) -> list[tuple]:
    shingle_sets = {doc_id: set(map(hash, shingles(text))) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        sizes = len(shingle_sets[left]), len(shingle_sets[right])
        if (
            groups[left] is groups[right]
            or not min(sizes)
            or 100 * min(sizes) < threshold_percent * max(sizes)
        ):
            continue
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        if 100 * intersection_size >= threshold_percent * (
            sum(sizes) - intersection_size
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id, _ in docs
    ]


def benchmark_overlap(
    docs: Sequence[Document], items: Sequence[tuple], width: int, slop: int = 0
) -> list[tuple]:
    """Return (doc_id, n_words, n_hit, item_ids) for each document."""
    windows = defaultdict(set)
    for item_id, text in items:
        tokens = tuple(terms(text)) if item_id is not None else ()
        for start in range(max(len(tokens) - width + 1, bool(tokens))):
            windows[tokens[start]].add((str(item_id), tokens[start : start + width]))

    results = []
    for doc_id, text in docs:
        tokens = terms(text)
        matched_positions = set()
        matched_item_ids = set()
        for start, first_token in enumerate(tokens):
            for item_id, window in windows.get(first_token, ()):
                remaining = iter(
                    enumerate(tokens[start : start + len(window) + slop], start + 1)
                )
                end = start
                for word in window:
                    if (
                        end := next(
                            (
                                token_end
                                for token_end, token in remaining
                                if token == word
                            ),
                            None,
                        )
                    ) is None:
                        break
                else:
                    matched_positions.update(range(start, end))
                    matched_item_ids.add(item_id)
        results.append(
            (doc_id, len(tokens), len(matched_positions), sorted(matched_item_ids))
        )
    return results


def classify_url(url: str | None, rules: Sequence[tuple[str, str, str]]) -> tuple:
    """Return (host, path, rule, verdict) using the longest matching rule, or allow the URL if none matches."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lower_ascii(host), slash + path
    matching_rules = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            domain + prefix,
            verdict,
        )
        for verdict, domain, prefix in rules
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(prefix)
    ]
    return host, path, *(max(matching_rules)[3:] if matching_rules else (None, "allow"))
