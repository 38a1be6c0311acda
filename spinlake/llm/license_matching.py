"""Detect licenses in a block of text using conditional compression and a word-level diff.

A block compresses better when the compression dictionary is a text that it contains. Ranking the
templates by bytes saved is fast and tolerates small edits, but cannot distinguish "may" from "may
not". The top candidates are therefore aligned with the block word by word and chosen by their diff.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from heapq import nlargest
from importlib.resources import files
from typing import NamedTuple

import zstandard

# Phrases that reference a license without quoting it, keyed by SPDX identifier.
LICENSE_STATEMENTS = {
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0-only": ("GNU General Public License, version 2",),
    "GPL-2.0-or-later": ("GNU General Public License, version 2 or later",),
    "GPL-3.0-only": ("GNU General Public License, version 3",),
    "GPL-3.0-or-later": ("GNU General Public License, version 3 or later",),
    "ISC": ("under the ISC License",),
    "LGPL-2.1-only": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3",),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
    "MIT": ("under the MIT License", "terms of the MIT License"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
}

# Creative Commons license names keyed by abbreviation, and the versions in use.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

# Words that change a license's meaning when added or removed, and equivalent spellings.
DECISIVE_WORDS = frozenset(
    {
        "affero",
        "except",
        "later",
        "lesser",
        "neither",
        "never",
        "no",
        "non",
        "not",
        "only",
    }
)
CANONICAL_SPELLINGS = {
    "https": "http",
    "licence": "license",
    "noderivs": "noderivatives",
    "v": "version",
}

# A negation immediately before a license name, as in "is no longer distributed under the".
_NEGATION_PATTERN = re.compile(
    r"(?:\b(?:cannot|neither|never|no\s+longer|nor|not)|n['’]t)"
    r"(?:[\s*#/]+(?:available|be|been|by|covered|distributed|governed|licen[cs]ed|of|offered"
    r"|published|released|subject|terms|the|to|under))*[\s*#/]+\Z",
    re.IGNORECASE,
)
_NEGATION_LOOKBACK_CHARS = 100

_WORD_PATTERN = re.compile(r"[0-9]++(?:\.[0-9]++)*+|[^\W\d_]++")
_COMPRESSION_LEVEL = 6
_PASSAGE_WORDS, _PASSAGE_OVERLAP = 100, 30


class LicenseTemplate(NamedTuple):
    """One text variant of a license."""

    license: str
    text: str


class LicenseNotice(NamedTuple):
    """The span of a template match, with the words missing or added relative to the template.

    A match is ``confirmed`` unless the diff contains a decisive word or one of the template's
    numbers, or the preceding text negates it.
    """

    start: int
    end: int
    license: str
    confirmed: bool
    saved_bytes: int
    missing: list[str]
    added: list[str]


def load_standard_templates() -> list[LicenseTemplate]:
    """Load the texts or standard headers of common licenses, plus their statements and SPDX tags."""
    template_dir = files(__package__) / "license_templates"
    license_texts = sorted(
        (f.name.removesuffix(".txt"), f.read_text("utf-8"))
        for f in template_dir.iterdir()
    )
    statements = [
        (name, phrase)
        for name, phrases in LICENSE_STATEMENTS.items()
        for phrase in phrases
    ]
    cc_statements = [
        (f"CC-{code}-{version}", f"{phrase} {version}")
        for code, name in CREATIVE_COMMONS.items()
        for version in CREATIVE_COMMONS_VERSIONS
        for phrase in (f"under CC {code}", f"Creative Commons {name}")
    ]
    variants = license_texts + statements + cc_statements
    spdx_tags = [(name, f"SPDX-License-Identifier: {name}") for name in dict(variants)]
    return [LicenseTemplate(*entry) for entry in variants + spdx_tags]


class LicenseMatcher:
    """Match license templates against blocks of text.

    Aligns the ``top_k`` templates by bytes saved and the ``top_k`` by bytes saved per template byte.
    A template matches if the number of differing words is at most ``tolerance`` times its word
    count, so a statement of only a few words must match exactly.
    """

    def __init__(
        self, templates: Sequence[LicenseTemplate], top_k: int, tolerance: float
    ):
        self._templates = templates
        self._winners = top_k
        self._tolerance = tolerance
        self._words = [
            [_normalize_word(m) for m in _WORD_PATTERN.finditer(template.text)]
            for template in templates
        ]
        self._plain = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        self._primed = [
            zstandard.ZstdCompressor(_COMPRESSION_LEVEL, _build_compression_dict(w))
            for w in self._words
        ]
        self._sizes = [len(_encode_words(words)) for words in self._words]

    def notices(self, block: str) -> Iterator[LicenseNotice]:
        """Yield the best match in a block, then repeat on the text before and after it."""
        pending_segments = [list(_WORD_PATTERN.finditer(block))]
        while pending_segments:
            word_matches = pending_segments.pop()
            if word_matches and (notice := self._best(word_matches)):
                yield notice
                pending_segments.append(
                    [word for word in word_matches if word.end() <= notice.start]
                )
                pending_segments.append(
                    [word for word in word_matches if word.start() >= notice.end]
                )

    def savings(self, words: Sequence[str]) -> list[int]:
        """Return the bytes saved by compressing ``words`` with each template as the dictionary."""
        # Pad the input because the compressor finds no matches in the last few bytes.
        content = _encode_words(words) + bytes(range(8))
        baseline_size = len(self._plain.compress(content))
        return [
            baseline_size - len(compressor.compress(content))
            for compressor in self._primed
        ]

    def _leaders(self, words: Sequence[str], saved_bytes: Sequence[int]) -> set[int]:
        """Return the top template indices by block savings or by size-normalized passage savings.

        A long template saves a few bytes on any text, which can outrank a fully quoted short one.
        """
        score_lists = [saved_bytes]
        for start in range(0, max(len(words) - _PASSAGE_OVERLAP, 1), _PASSAGE_WORDS):
            passage = words[start : start + _PASSAGE_WORDS + _PASSAGE_OVERLAP]
            passage_savings = (
                saved_bytes if len(passage) == len(words) else self.savings(passage)
            )
            score_lists.append(
                [saving / size for saving, size in zip(passage_savings, self._sizes)]
            )
        indices = range(len(saved_bytes))
        return {
            index
            for scores in score_lists
            for index in nlargest(self._winners, indices, scores.__getitem__)
        }

    def _best(self, word_matches: Sequence[re.Match]) -> LicenseNotice | None:
        words = [_normalize_word(word) for word in word_matches]
        saved_bytes = self.savings(words)
        scored_notices = []
        for index in self._leaders(words, saved_bytes):
            template = self._words[index]
            max_diffs = int(self._tolerance * len(template))
            if not (runs := _find_matching_blocks(template, words, max_diffs)):
                continue
            start = runs[0].b
            stop = runs[-1].b + runs[-1].size
            missing = _get_unmatched_words(
                template, [(run.a, run.size) for run in runs], 0, len(template)
            )
            added = _get_unmatched_words(
                words, [(run.b, run.size) for run in runs], start, stop
            )
            if (n_diffs := len(missing) + len(added)) <= max_diffs:
                number_changed = any(word[0].isdigit() for word in missing)
                meaning_changed = not DECISIVE_WORDS.isdisjoint(missing + added)
                confirmed = not (
                    number_changed
                    or meaning_changed
                    or _is_negated(word_matches[start])
                )
                span = word_matches[start].start(), word_matches[stop - 1].end()
                license_id = self._templates[index].license
                notice = LicenseNotice(
                    *span, license_id, confirmed, saved_bytes[index], missing, added
                )
                scored_notices.append(
                    (len(missing) + n_diffs - len(template), index, notice)
                )
        return min(scored_notices)[-1] if scored_notices else None


def _normalize_word(word: re.Match) -> str:
    lowercased = word[0].lower()
    return CANONICAL_SPELLINGS.get(lowercased, lowercased)


def _is_negated(word: re.Match) -> bool:
    return bool(
        _NEGATION_PATTERN.search(
            word.string, word.start() - _NEGATION_LOOKBACK_CHARS, word.start()
        )
    )


def _encode_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _build_compression_dict(words: Sequence[str]) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(
        _encode_words(words), zstandard.DICT_TYPE_RAWCONTENT
    )


def _find_matching_blocks(
    template: Sequence[str], words: Sequence[str], max_diffs: int
) -> list[Match]:
    """Return the matching runs of words, excluding spurious matches in the surrounding text."""
    vocabulary = set(words)
    if sum(word not in vocabulary for word in template) > max_diffs:
        return []
    runs = SequenceMatcher(None, template, words, autojunk=False).get_matching_blocks()[
        :-1
    ]
    if not runs:
        return []
    longest = max(runs, key=lambda run: run.size)
    start = max(longest.b - longest.a - max_diffs, 0)
    window = words[start : longest.b - longest.a + len(template) + max_diffs]
    runs = SequenceMatcher(
        None, template, window, autojunk=False
    ).get_matching_blocks()[:-1]
    return [run._replace(b=run.b + start) for run in runs]


def _get_unmatched_words(
    words: Sequence[str], runs: list[tuple[int, int]], start: int, stop: int
) -> list[str]:
    matched_indices = {
        run_start + offset for run_start, size in runs for offset in range(size)
    }
    return [
        words[index] for index in range(start, stop) if index not in matched_indices
    ]
