"""Brute-force reference implementations of the corpus operators over ``(doc_id, text)`` pairs."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict

import numpy as np
import xxhash

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate(_ASCII_LOWER)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def ngrams(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def shingles(items, width):
    return ngrams(items, min(width, len(items))) if items else []


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def connected_components(ids, adjacency):
    """Label components by propagating the minimum ID over a Boolean adjacency matrix."""
    labels = np.array(ids)
    while True:
        updated = np.array(
            [labels[row].min(initial=label) for row, label in zip(adjacency, labels)]
        )
        if (updated == labels).all():
            return labels.tolist()
        labels = updated


def cluster_by_cosine(rows, threshold):
    """Return ``(vec_id, n_links, component_id, kept)`` for valid ``(vec_id, vector, label)``."""
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = vectors.astype(np.float32).astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    similarities = vectors @ vectors.T / np.outer(norms, norms)
    adjacency = (similarities >= threshold) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    nodes = zip(
        ids.tolist(),
        adjacency.sum(axis=1).tolist(),
        connected_components(ids, adjacency),
    )
    return [
        (vec_id, n_links, min_id, vec_id == min_id) for vec_id, n_links, min_id in nodes
    ]


def compute_simhash(text, width=3):
    encoded = [
        " ".join(shingle).encode() for shingle in shingles(words(lower(text)), width)
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in encoded], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_by_hamming(ids, fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return connected_components(
        ids,
        [np.bitwise_count(fingerprints ^ fp) <= max_distance for fp in fingerprints],
    )


def remove_duplicate_lines(docs, width=3):
    """Deduplicate line windows and return ``(doc_id, text, n_lines, n_removed)``."""
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        lines, removed = [] if text is None else text.split("\n"), set()
        for start, window in enumerate(ngrams(lines, width)):
            if window in seen and words("".join(window)):
                removed.update(range(start, start + width))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append(
            (doc_id, deduped_text if lines else None, len(lines), len(removed))
        )
    return results


def remove_duplicate_passages(docs, width):
    """Return ``(doc_id, remaining words joined by spaces, n_words, n_removed)``."""
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        tokens, removed = words(text), set()
        windows = ngrams(tokens, width)
        for start, window in enumerate(windows):
            if window in seen:
                removed.update(range(start, start + width))
        seen.update(windows)
        deduped_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )
        results.append((doc_id, deduped_text, len(tokens), len(removed)))
    return results


def find_contamination(docs, benchmark_items, width):
    """Match benchmark n-grams and return ``(doc_id, n_words, n_hit, sorted item IDs)``."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        for window in shingles(terms(text), width):
            item_ids_by_ngram[window].add(item_id)
    results = []
    lengths = {len(window) for window in item_ids_by_ngram}
    for doc_id, text in docs:
        tokens = terms(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start, window in enumerate(ngrams(tokens, length)):
                if window in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[window]
        results.append(
            (doc_id, len(tokens), len(matched_positions), sorted(matched_item_ids))
        )
    return results


def matches_with_slop(phrase, tokens, slop):
    """Return whether the phrase is a subsequence of any window of ``len(phrase) + slop`` tokens."""
    windows = (
        iter(tokens[start : start + len(phrase) + slop]) for start in range(len(tokens))
    )
    return any(all(word in window for word in phrase) for window in windows)


def unigram_scores(training_texts, docs):
    """Return ``(doc_id, n_tokens, n_known, log10 probability)``; None is the end token."""
    counts = Counter(
        token for text in training_texts for token in [*words(lower(text)), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    results = []
    for doc_id, text in docs:
        token_counts = [counts[token] for token in [*words(lower(text)), None]]
        score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        results.append(
            (doc_id, len(token_counts), sum(count > 0 for count in token_counts), score)
        )
    return results


def find_strict_pii(text):
    """Return validated PII matches as ``(kind, start, end)``, ordered by kind and start."""

    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def luhn_checksum(digits):
        return sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
        )

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and luhn_checksum(extract_digits(match)) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
