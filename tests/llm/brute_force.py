"""Brute-force reference implementations of the exact operators, using plain Python lists."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def lower(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def mark_repeated_units(sequences, length):
    """Return a mask per sequence of the units covered by a window that occurs more than once."""
    windows = [
        [seq[i : i + length] for i in range(len(seq) - length + 1)] for seq in sequences
    ]
    counts = Counter(window for seq_windows in windows for window in seq_windows)
    masks = []
    for units, seq_windows in zip(sequences, windows):
        mask, covered_end = [], 0
        for i in range(len(units)):
            if i < len(seq_windows) and counts[seq_windows[i]] > 1:
                covered_end = i + length
            mask.append(i < covered_end)
        masks.append(mask)
    return masks


def mask_to_spans(mask):
    spans, start = [], 0
    for is_removed, run in groupby(mask):
        size = len(list(run))
        if is_removed:
            spans.append((start, start + size))
        start += size
    return spans


def without_repeats(sequences, length, join):
    """Return (unit count, removed count, removed spans, joined remaining units) per sequence."""
    return [
        (
            len(units),
            sum(mask),
            mask_to_spans(mask),
            join(u for u, removed in zip(units, mask) if not removed),
        )
        for units, mask in zip(sequences, mark_repeated_units(sequences, length))
    ]


def without_repeated_bytes(texts, length=200):
    return without_repeats([(text or "").encode() for text in texts], length, bytes)


def without_repeated_words(texts, length=35):
    return without_repeats(
        [tuple(split_words(text)) for text in texts], length, " ".join
    )


def without_shared_lines(texts):
    """Return (line count, dropped count, remaining text) per text, using its index as its id."""
    lines_by_doc = [(text or "").split("\n") for text in texts]
    first_doc_ids, results = {}, []
    for doc_id, lines in enumerate(lines_by_doc):
        keys = [lower(line.strip(" \t\n\x0b\x0c\r")) for line in lines]
        keep_mask = [
            len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
            for key in keys
        ]
        kept_lines = [line for line, keep in zip(lines, keep_mask) if keep]
        results.append(
            (len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return results


def contamination(texts, items, window=13):
    """Return (word count, matched word count, matched item ids, contaminated flag) per text."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    phrase_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            phrase_index[words[start : start + window]].add(item_id)
    results = []
    for words in map(tokenize, texts):
        hit_positions, matched_ids = set(), set()
        for size in set(map(len, phrase_index)):
            for start in range(len(words) - size + 1):
                if sources := phrase_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids.update(
                        str(source) for source in sources if source is not None
                    )
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (len(words), len(hit_positions), sorted(matched_ids), is_contaminated)
        )
    return results


def shingle_sets(texts, length):
    sets = []
    for text in texts:
        words = split_words(lower(text))
        starts = range(max(len(words) - length + 1, bool(words)))
        sets.append({" ".join(words[start : start + length]) for start in starts})
    return sets


def links(sets, percent):
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (
            union_size := len(left) + len(right) - overlap
        ):
            yield i, j, overlap / union_size


def components(texts, length=5, percent=80):
    """Return (shingle count, connected component id) per text, using its index as its id."""
    sets = shingle_sets(texts, length)
    labels = list(range(len(sets)))
    for i, j, _ in links(sets, percent):
        low, high = sorted((labels[i], labels[j]))
        if low < high:
            labels = [low if label == high else label for label in labels]
    return [(len(shingles), label) for shingles, label in zip(sets, labels)]


def top_scores(queries, vectors, k=10):
    """Return the top-k (query id, rank, vector id, score) rows for lists of (id, int vector)."""
    results = []
    for query_id, query in queries:
        candidates = [
            (vec_id, vector) for vec_id, vector in vectors if vec_id != query_id
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in candidates
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def unigram_scores(texts, train_texts):
    """Return each text's total, known and training token counts and its add-0.1 log10 score."""
    counts = Counter(
        token for text in train_texts for token in [*split_words(lower(text)), None]
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    results = []
    for text in texts:
        token_counts = [counts[token] for token in [*split_words(lower(text)), None]]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        results.append(
            (len(token_counts), sum(count > 0 for count in token_counts), total, score)
        )
    return results
