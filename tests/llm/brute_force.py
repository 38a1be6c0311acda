"""Brute-force reference implementations used to verify the corpus operators."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

from tokenizers import Tokenizer

from spinlake.llm.queries import TOKENIZER_FILE

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def ngrams(items: list[str], n: int) -> list[tuple]:
    return [tuple(items[start : start + n]) for start in range(len(items) - n + 1)]


def near_duplicates(
    texts: dict, shingle_size: int, threshold_percent: int = 80
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = re.findall(WORD_PATTERN, lowercase_ascii(text))
        return set(ngrams(words, min(shingle_size, len(words)))) if words else set()

    def find_root(doc_id: int) -> int:
        return doc_id if parent[doc_id] == doc_id else find_root(parent[doc_id])

    shingles = {i: get_shingles(text) for i, text in texts.items()}
    parent = {i: i for i in texts}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if a and 100 * min(len(a), len(b)) >= threshold_percent * max(len(a), len(b)):
            intersection_size = len(a & b)
            if 100 * intersection_size >= threshold_percent * (
                len(a) + len(b) - intersection_size
            ):
                min_root, max_root = sorted([find_root(id_a), find_root(id_b)])
                parent[max_root] = min_root
    return sorted((i, len(shingles[i]), find_root(i), find_root(i) == i) for i in texts)


def quality_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    line_counts = Counter(
        line for line in text.split("\n") if re.search(WORD_PATTERN, line)
    )
    trigrams = ngrams(words, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        line_counts.total() - len(line_counts),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def contamination(
    texts: dict, benchmark_items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for ngram in ngrams(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    sizes = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for doc_id, text in texts.items():
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start, ngram in enumerate(ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(matched_ids - {None}),
            )
        )
    return sorted(results)


def find_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(pii_type: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if pii_type == "ip":
            return all(
                len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in value.split(".")
            )
        if pii_type == "card":
            luhn = sum(
                sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
            )
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        return pii_type == "email" or 9 <= len(digits) <= 15

    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encode_text(text: str | None, eos_id: int, name: str = TOKENIZER_FILE) -> list[int]:
    return [
        *_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
