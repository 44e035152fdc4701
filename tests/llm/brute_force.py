"""Brute-force reference implementations of the training-data operators."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

from tokenizers import Tokenizer

from quarterline.llm.corpus import resolve_tokenizer_path


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def shingles(text, n_words):
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + n_words]) for i in range(max(len(words) - n_words + 1, 1))
    } - {()}


def cluster_by_jaccard(texts, threshold="0.75", n_words=5):
    shingle_sets = {key: shingles(text, n_words) for key, text in texts.items()}
    min_similarity = Fraction(threshold)

    def is_similar(a, b):
        n_common = len(a & b)
        return (
            n_common
            and Fraction(n_common, len(a) + len(b) - n_common) >= min_similarity
        )

    component_ids = find_connected_components(
        shingle_sets,
        (
            p
            for p in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[p[0]], shingle_sets[p[1]])
        ),
    )
    return {key: (len(shingle_sets[key]), component_ids[key]) for key in shingle_sets}


def find_repeated_spans(texts, width):
    contents = {key: text.encode() for key, text in texts.items()}
    ngram_counts = Counter(
        c[i : i + width] for c in contents.values() for i in range(len(c) - width + 1)
    )
    spans = {key: [] for key in contents}
    for key, content in contents.items():
        for start in range(len(content) - width + 1):
            if ngram_counts[content[start : start + width]] > 1:
                should_merge = spans[key] and spans[key][-1][1] >= start
                spans[key].append(
                    (spans[key].pop()[0] if should_merge else start, start + width)
                )
    return spans


def get_segments_outside_spans(text, spans):
    content = text.encode()
    offsets = [0, *(offset for span in spans for offset in span), len(content)]
    return [content[start:end] for start, end in zip(offsets[::2], offsets[1::2])]


def tokenize_texts(texts, tokenizer_name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    return {key: [*encoding.ids, 1] for key, encoding in zip(texts, encodings)}
