"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter

import regex
import xxhash

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def terms(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def smallest_capacity(sizes, num_shards):
    """Return the minimum capacity needed to split `sizes` into `num_shards` contiguous shards."""
    min_capacity = [sum(sizes[:end]) for end in range(len(sizes) + 1)]
    prefix_sums = list(min_capacity)
    for _ in range(num_shards - 1):
        min_capacity = [
            min(
                max(min_capacity[cut], prefix_sums[end] - prefix_sums[cut])
                for cut in range(end + 1)
            )
            for end in range(len(prefix_sums))
        ]
    return min_capacity[-1]


def find_secret_spans(text, rules):
    matches = [
        (match.start(), rule_index, rule.kind, match.end(), len(match[rule.group]))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        (kind, start, end, length) for start, _, kind, end, length in sorted(matches)
    ]


def bm25_top_k(texts, queries, k, k1=1.2, b=0.75):
    term_freqs = {doc_id: Counter(terms(text)) for doc_id, text in texts.items()}
    doc_freqs = Counter(term for counts in term_freqs.values() for term in counts)
    doc_lengths = {doc_id: counts.total() for doc_id, counts in term_freqs.items()}
    mean_length = sum(doc_lengths.values()) / len(term_freqs)

    def score_term(term, doc_id):
        idf = math.log(
            1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        tf = term_freqs[doc_id][term]
        length_norm = k1 * (1 - b + b * doc_lengths[doc_id] / mean_length)
        return idf * tf * (k1 + 1) / (tf + length_norm)

    for query_id, text in queries.items():
        query_freqs = Counter(terms(text))
        hits = [
            (
                -round(
                    sum(
                        query_freqs[term] * score_term(term, doc_id)
                        for term in shared_terms
                    ),
                    6,
                ),
                doc_id,
            )
            for doc_id, counts in term_freqs.items()
            if (shared_terms := query_freqs.keys() & counts.keys())
        ]
        for rank, (neg_score, doc_id) in enumerate(sorted(hits)[:k], 1):
            yield query_id, rank, doc_id, -neg_score


def remove_common_lines(rows, indexed_rows, min_documents):
    def normalize(line):
        return lower_ascii(line.strip(ASCII_WHITESPACE))

    texts = [
        text for _, text in {(doc_id, text or "") for doc_id, text in indexed_rows}
    ]
    doc_freqs = Counter(
        key for text in texts for key in set(map(normalize, text.split("\n")))
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or doc_freqs[normalize(line)] < min_documents
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def simhash(text):
    words = re.findall(f"[^{ASCII_WHITESPACE}]+", lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_hamming_pairs(fingerprints, max_distance):
    pairs = ((a, b) for a in fingerprints for b in fingerprints if a != b)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance}


def group_near_duplicates(rows):
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_hamming_pairs(fingerprints, 4)
    )
    for doc_id, fingerprint in doc_fingerprints:
        ids = [
            other_id
            for other_id, fp in doc_fingerprints
            if fp in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


def find_contamination(rows, items, min_containment=0.8):
    def extract_shingles(text):
        words = terms(text)
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    item_shingles = [
        (item_id, extract_shingles(text)) for item_id, text in set(items) if terms(text)
    ]
    for doc_id, text in set(rows):
        doc_shingles = extract_shingles(text)
        for item_id, shingles in item_shingles:
            if len(shingles & doc_shingles) / len(shingles) >= min_containment:
                yield doc_id, item_id, len(shingles & doc_shingles) / len(shingles)


def remove_repeated_substrings(rows, window_size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        t[i : i + window_size]
        for _, t in texts
        for i in range(len(t) - window_size + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, masked in zip(text, duplicate_mask) if not masked
        )
