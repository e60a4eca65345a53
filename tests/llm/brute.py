"""Brute-force reference implementations of the operators, used as test oracles."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import xxhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text, shingle_words=4):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - shingle_words + 1, 1) if tokens else 0)
    hashes = [
        xxhash.xxh64(
            " ".join(tokens[i : i + shingle_words]).encode(), seed=42
        ).intdigest()
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_components(fingerprints, radius):
    """Map each ID in a dict of unsigned fingerprints to the smallest ID in its connected component."""
    component_ids = {}
    for root in sorted(fingerprints):
        queue = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for node in queue:
            for candidate, value in fingerprints.items():
                if (
                    candidate not in component_ids
                    and (value ^ fingerprints[node]).bit_count() <= radius
                ):
                    component_ids[candidate] = root
                    queue.append(candidate)
    return component_ids


def deduplicate_substrings(texts, window):
    """Map each ID in a dict of texts to its original word count and the words left after deduplication.

    A word is removed if it falls within a window that duplicates an earlier one.
    """
    seen, results = set(), {}
    for doc_id in sorted(texts):
        tokens, removed_positions = words(texts[doc_id]), set()
        for start in range(len(tokens) - window + 1):
            if (ngram := " ".join(tokens[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        results[doc_id] = len(tokens), [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]
    return results


def quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def char_histogram(text):
    """Return counts by character class.

    The bins are non-uppercase letters and marks, symbols, uppercase letters, digits, separator punctuation,
    exclamation and question marks, other characters, and word boundaries (one per word).
    """
    counts = [0] * 7 + [len(words(text))]
    for char in "".join(words(text)):
        category = unicodedata.category(char)
        is_plain = category in ("Ll", "Lo", "Lm") or category[0] == "M"
        is_upper = category in ("Lu", "Lt")
        bin_matches = [
            is_plain,
            char in "#*$%&|<>",
            is_upper,
            category[0] == "N",
            char in ".,;:。、，",
        ]
        counts[[*bin_matches, char in "!?", True].index(True)] += 1
    return counts


def js_distance(p_counts, q_counts):
    pairs = [
        (p_count / sum(p_counts), q_count / sum(q_counts))
        for p_count, q_count in zip(p_counts, q_counts)
    ]
    return math.sqrt(
        sum(p * math.log2(2 * p / sum(pair)) for pair in pairs for p in pair if p) / 2
    )


def quality_verdicts(docs):
    """Map each document ID to its keep flag and its character- and word-level Jensen-Shannon distances."""

    def smoothed_histogram(texts, prior):
        return [
            count + 100_000 * weight / sum(prior)
            for count, weight in zip(char_histogram(" ".join(texts)), prior)
        ]

    def word_histogram(tokens, top_words):
        return [
            *map(tokens.count, top_words),
            sum(word not in top_words for word in tokens),
        ]

    def exceeds(distance, threshold, n_bins, n_samples):
        return distance is not None and distance**2 > threshold**2 + (
            n_bins - 1
        ) / (4 * math.log(2) * n_samples)

    pooled = smoothed_histogram(
        [doc.text or "" for doc in docs],
        (0.8, 0, 0.015, 0.002, 0.015, 0.001, 0.002, 0.165),
    )
    verdicts = {}
    for lang in {doc.lang or "" for doc in docs}:
        texts = {doc.doc_id: doc.text or "" for doc in docs if (doc.lang or "") == lang}
        all_words = words(" ".join(texts.values()))
        top_words = [
            word
            for _, word in sorted(
                (-count, word) for word, count in Counter(all_words).items()
            )[:16]
        ]
        char_baseline = smoothed_histogram(texts.values(), pooled)
        word_baseline = word_histogram(all_words, top_words)
        for doc_id, text in texts.items():
            n_words, n_chars, *_, n_repeated = quality_counts(text)
            char_dist = (
                js_distance(char_histogram(text), char_baseline)
                if n_chars >= 50
                else None
            )
            word_dist = (
                js_distance(word_histogram(words(text), top_words), word_baseline)
                if n_words >= 40
                else None
            )
            is_outlier = exceeds(char_dist, 0.2, 8, n_chars) or exceeds(
                word_dist, 0.25, len(top_words) + 1, n_words
            )
            verdicts[doc_id] = (
                n_words >= 10 and 5 * n_repeated <= n_words and not is_outlier,
                char_dist,
                word_dist,
            )
    return verdicts


def url_verdicts(urls, rules, links):
    """Map each URL to its directly matching rule and its verdict, resolving aliases with union-find."""
    parents = {}

    def parse_url(url):
        host, path, query = re.search(r"://([^/?#]*)([^?#]*)([^#]*)", url).groups()
        return host.lower(), path, query

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    def match_rule(host, path, _):
        matches = [
            (len(domain + prefix), action == "allow", domain + prefix, action)
            for action, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches, default=(None,) * 4)[2:]

    for source, target in links:
        parents[find_root(parse_url(source))] = find_root(parse_url(target))
    actions = defaultdict(set)
    for node in list(parents):
        actions[find_root(node)].add(match_rule(*node)[1])
    verdicts = {}
    for url in urls:
        rule, action = match_rule(*parse_url(url))
        verdicts[url] = rule, action or (
            "block"
            if actions[find_root(parse_url(url))] - {None} == {"block"}
            else "allow"
        )
    return verdicts


def merge_message_events(events):
    """Replay events sequentially and return each conversation's final (role, text) messages in turn order."""
    messages = {}
    for conv_id, turn, _, _, event_type, role, text in sorted(
        set(events), key=lambda event: event[3]
    ):
        old_role, old_text, is_deleted = messages.get((conv_id, turn), ("", "", False))
        if event_type == "delta":
            messages[conv_id, turn] = role or old_role, old_text + text, is_deleted
        else:
            messages[conv_id, turn] = role or old_role, text, event_type == "delete"
    conversations = defaultdict(list)
    for (conv_id, _), (role, text, is_deleted) in sorted(messages.items()):
        if not is_deleted:
            conversations[conv_id].append((role, text))
    return conversations


def find_closest_passage(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (pattern_symbol != symbol),
                    prev_column[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def best_two_fit(lengths, capacity):
    """Return the bins produced by best-two-fit packing, placing one item at a time."""
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if pairs and len(current_bin) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            for length in pair:
                remaining.remove(length)
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            current_bin += pair
        bins.append(sorted(current_bin))
    return bins


def runs(sequence, min_length):
    """Return (start, length, period) for every periodic run by checking each period at each position."""
    periods_by_span = {}
    for period in range(1, len(sequence) // 2 + 1):
        start = 0
        for i in range(len(sequence) - period + 1):
            if i + period == len(sequence) or sequence[i] != sequence[i + period]:
                if i + period - start >= max(min_length, 2 * period):
                    periods_by_span.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted(
        ((*span, period) for span, period in periods_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repetition_loops(sequence, periodic_runs):
    removed_positions = {
        i
        for start, length, period in periodic_runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(sequence) if i not in removed_positions]


def source_audit(rows, min_documents=3, top_terms=200):
    """Yield ranked chi-squared scores for source pairs and overrepresented terms from (lang, source, text) rows."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowercased)
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def smoothed_frequencies(counts, vocab):
        total = sum(counts[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

    for lang, counts_by_source in term_counts.items():
        vocab = [
            term for term, n_docs in doc_freqs[lang].items() if n_docs >= min_documents
        ]
        baseline = smoothed_frequencies(
            sum(counts_by_source.values(), Counter()), vocab
        )
        freqs_by_source = {
            source: smoothed_frequencies(counts, vocab)
            for source, counts in counts_by_source.items()
        }
        for source, p in freqs_by_source.items():
            others = {
                other: q for other, q in freqs_by_source.items() if other != source
            }
            pairs = {
                other: sum((p[term] - q[term]) ** 2 // q[term] for term in vocab)
                for other, q in others.items()
            }
            overrepresented = (
                term
                for term in vocab
                if counts_by_source[source][term] and p[term] > baseline[term]
            )
            terms = {
                term: (p[term] - baseline[term]) ** 2 // baseline[term]
                for term in overrepresented
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                yield from (
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(ranked, 1)
                )
