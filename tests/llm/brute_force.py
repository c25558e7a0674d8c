"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words, n):
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    parents = {node: node for node in ids}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in ids}


def find_secret_spans(text):
    assign_pattern = "(password|passwd|secret|token|api_?key)"
    assign_pattern += r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    matches = [
        (m.span(), 0)
        for m in re.finditer(assign_pattern, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    matches += [
        (m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    matches += [
        (m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    matches.sort(key=lambda match: (match[0][0], match[1]))
    return [(("assign", "access", "hex")[rank], *span) for span, rank in matches]


def cluster_vectors(vectors, threshold):
    """Map each id to its degree and component id in the cosine similarity graph."""
    ids_by_dim = defaultdict(list)
    for vec_id, vector in vectors.items():
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            ids_by_dim[len(vector)].append(vec_id)
    edges = []
    for ids in ids_by_dim.values():
        matrix = np.array([vectors[node] for node in ids], float)
        norms = np.linalg.norm(matrix, axis=1)
        is_similar = np.triu(matrix @ matrix.T / np.outer(norms, norms) >= threshold, 1)
        edges += [(ids[a], ids[b]) for a, b in np.argwhere(is_similar)]
    degrees = Counter(node for edge in edges for node in edge)
    return {
        node: (degrees[node], root) for node, root in components(vectors, edges).items()
    }


def cluster_by_shingles(texts, threshold_pct):
    """Map each id to its shingle count and component id in the Jaccard similarity graph."""
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingles[doc_id] = (
            set(word_ngrams(words, min(5, len(words)))) if words else set()
        )
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if left
        and 100 * min(len(left), len(right))
        >= threshold_pct * max(len(left), len(right))
        and 100 * (overlap := len(left & right))
        >= threshold_pct * (len(left) + len(right) - overlap)
    ]
    return {
        node: (len(shingles[node]), root)
        for node, root in components(texts, edges).items()
    }


def compute_text_stats(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = word_ngrams(words, 3)
    ngram_counts = Counter(ngrams)
    repeated = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def evaluate_quality_rules(texts, hosts):
    """Map each id to (*text stats, failed, words removed, kept) under the default rules."""
    stats = {doc_id: compute_text_stats(text) for doc_id, text in texts.items()}
    failed = {
        doc_id: n < 50 or 2 * n_repeated > n
        for doc_id, (n, *_, n_repeated) in stats.items()
    }
    lines, docs_by_line = {}, defaultdict(dict)
    for doc_id, text in texts.items():
        normalized = re.sub("[0-9]+", "0", (text or "").lower()).split("\n")
        lines[doc_id] = [(hosts[doc_id], *words_of(line)) for line in normalized]
        for line in lines[doc_id]:
            docs_by_line[line][text] = doc_id

    def count_removed_words(doc_id, exemptions):
        boilerplate = (line for line in lines[doc_id] if len(docs_by_line[line]) > 4)
        return sum(
            len(line) - 1
            for line in boilerplate
            if exemptions.get(line) != texts[doc_id]
        )

    def lacks_content(doc_id, exemptions):
        n_words = stats[doc_id][0]
        n_removed = count_removed_words(doc_id, exemptions)
        return 100 * n_removed > 70 * n_words or n_words - n_removed < 25

    low_content_ids = {doc_id for doc_id in texts if lacks_content(doc_id, {})}
    exemptions = {}
    for line, id_by_text in docs_by_line.items():
        passing_ids = {doc_id for doc_id in id_by_text.values() if not failed[doc_id]}
        if len(passing_ids - low_content_ids) < min(
            5, len(passing_ids & low_content_ids)
        ):
            candidates = (texts[doc_id] for doc_id in passing_ids & low_content_ids)
            exemptions[line] = min(
                candidates, key=lambda text: hashlib.md5(text.encode()).digest()
            )
    return {
        i: (
            *stats[i],
            failed[i],
            count_removed_words(i, exemptions),
            not (failed[i] or lacks_content(i, exemptions)),
        )
        for i in texts
    }


def remove_duplicate_ngrams(texts, n):
    """Map each id to its words, excluding n-grams that occur in a document with a smaller id."""
    seen, remaining_words = set(), {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        ngrams = word_ngrams(words, n)
        removed = {
            i + j for i, ngram in enumerate(ngrams) if ngram in seen for j in range(n)
        }
        remaining_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed
        ]
        seen.update(ngrams)
    return remaining_words


def best_fit_decreasing(lengths, capacity):
    """Return the number of bins used by best-fit decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        candidates = [space for space in free_space if space >= length]
        if candidates:
            free_space[free_space.index(min(candidates))] -= length
        else:
            free_space.append(capacity - length)
    return len(free_space)


def earliest_deadline_first(weights, n_slots):
    """Return the index of the stream scheduled in each slot."""
    served = [0] * len(weights)
    total = sum(weights)
    schedule = []
    for slot in range(n_slots):
        released = [
            i
            for i, weight in enumerate(weights)
            if weight and served[i] * total // weight <= slot
        ]
        schedule.append(
            min(released, key=lambda i: -(-(served[i] + 1) * total // weights[i]))
        )
        served[schedule[-1]] += 1
    return schedule


def best_path_value(scores, penalty):
    """Return the best Viterbi path score: one score per column, minus a penalty per row switch."""
    totals = np.zeros(len(scores))
    for column in scores.T:
        totals = np.maximum(totals, totals.max() - penalty) + column
    return totals.max()


def align_tokens(a_tokens, b_tokens):
    """Align two lists of (id, bytes) tokens, returning serialized groups and linked id pairs."""

    def byte_ranges(tokens):
        ends = list(accumulate(len(token_bytes) for _, token_bytes in tokens))
        return [
            (token_id, end - len(token_bytes), end)
            for (token_id, token_bytes), end in zip(tokens, ends)
        ]

    a = byte_ranges(a_tokens)
    b = byte_ranges(b_tokens)
    boundaries = sorted({end for *_, end in a} & {end for *_, end in b})
    groups = [([], []) for _ in boundaries]
    for side, tokens in enumerate((a, b)):
        for token in tokens:
            groups[bisect_left(boundaries, token[2])][side].append(token)
    links = [
        (a_id, b_id)
        for left, right in groups
        for a_id, a_start, a_end in left
        for b_id, b_start, b_end in right
        if a_start < b_end and b_start < a_end
    ]
    serialized = (
        [",".join(str(token[0]) for token in side) for side in group]
        for group in groups
    )
    return ["|".join(group) for group in serialized], links


def frequent_term_counts(rows, min_documents):
    """Count frequent terms by (lang, source, term), given rows of (text, lang, source)."""
    counts, doc_freq = Counter(), Counter()
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts.update((lang or "", source or "", term) for term in terms)
        doc_freq.update((lang or "", term) for term in set(terms))
    return {
        key: n for key, n in counts.items() if doc_freq[key[0], key[2]] >= min_documents
    }


def compute_source_divergence(rows, min_documents, top_terms):
    """Compute the expected source audit rows from dense distributions over all frequent terms."""
    counts = frequent_term_counts(rows, min_documents)
    findings = []

    def smoothed_shares(term_counts):
        total = sum(term_counts) + len(term_counts)
        return [1 + 10**9 * (count + 1) // total for count in term_counts]

    for lang in {lang or "" for _, lang, _ in rows}:
        sources = {
            source or "" for _, row_lang, source in rows if (row_lang or "") == lang
        }
        terms = sorted({term for term_lang, _, term in counts if term_lang == lang})
        source_counts = {
            src: [counts.get((lang, src, term), 0) for term in terms] for src in sources
        }
        source_shares = {
            source: smoothed_shares(source_counts[source]) for source in sources
        }
        overall_shares = smoothed_shares(
            [sum(column) for column in zip(*source_counts.values())]
        )
        for source in sources:
            pair_scores = {
                other: sum(
                    (p - q) ** 2 // q
                    for p, q in zip(source_shares[source], source_shares[other])
                )
                for other in sources - {source}
            }
            term_scores = {
                term: (p - q) ** 2 // q
                for term, count, p, q in zip(
                    terms, source_counts[source], source_shares[source], overall_shares
                )
                if count and p > q
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda item: (-item[1], item[0].encode())
                )
                findings += [
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked[:limit], 1)
                ]
    return sorted(findings)
