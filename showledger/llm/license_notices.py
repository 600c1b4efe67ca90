"""Detect short license notices with fuzzy matching to tolerate misspellings.

If a phrase is split into k + 1 seeds, at least one is unchanged after k edits. A single
Aho-Corasick pass finds the seeds of all phrases, and the expensive fuzzy match runs only near them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from showledger.llm.batches import Columns, map_text_slices
from showledger.llm.identity import select_id_and_text
from showledger.llm.words import ALPHANUMERIC_RULE, Words

_RESULT_SCHEMA = (
    "doc_id long, n_words long, notices array<struct<label string, phrase string, edits int, "
    "first_word long, n_words long, byte_start long, byte_end long>>"
)


@dataclass(frozen=True)
class Notice:
    """A lowercase phrase to search for and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self) -> None:
        words = self.phrase.encode().translate(ALPHANUMERIC_RULE.byte_table).split()
        if b" ".join(words).decode() != self.phrase:
            raise ValueError(f"Expected plain lower-case words in {self}")
        if not 0 <= 2 * self.max_edits < len(self.phrase):
            raise ValueError(f"Edits must leave more than half of the phrase in {self}")


# Common license names. Short names must match exactly, since one edit would match unrelated words.
NOTICES = (
    Notice("apache", "apache license", 1),
    Notice("bsd", "bsd license", 1),
    Notice("cc-by", "cc by"),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("gfdl", "free documentation license", 2),
    Notice("gpl", "general public license", 2),
    Notice("mit", "mit licence"),
    Notice("mit", "mit license"),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "public domain", 1),
    Notice("reserved", "all rights reserved", 2),
)


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the matched ``notices``, in text order, for each row.

    A-Z are lowercased, and words are split on non-alphanumeric ASCII characters. A match is a span
    of whole words within the notice's edit distance. It has ``label``, ``phrase``, ``edits``, a
    word span (zero-based ``first_word``, ``n_words``) and a UTF-8 byte span in the text. All exact
    matches are reported. A fuzzy match is reported only if it does not overlap a better or earlier
    match of the same phrase.

    Each input row produces one output row, regardless of its id or length. A null text has no
    words. Other columns are ignored.
    """
    notices = tuple(notices)

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"], ALPHANUMERIC_RULE)
        scanner = _get_scanner(notices)
        texts = words.phrases(words.first[:-1], words.counts).to_pylist()
        matches = [
            list(_locate_notices(scanner, words, i, f" {text} "))
            for i, text in enumerate(texts)
        ]
        return {"doc_id": batch["doc_id"], "n_words": words.counts, "notices": matches}

    return map_text_slices(select_id_and_text(docs), scan_batch, _RESULT_SCHEMA)


class _Match(NamedTuple):
    edits: int
    start: int
    end: int
    notice: int


class _Scanner:
    """Match notices in normalized text that has a single space before and after every word."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        self._patterns = [
            [
                regex.compile(
                    rf"(?<= )(?! )(?:{regex.escape(n.phrase)}){{e<={edits}}}(?<! )(?= )"
                )
                for edits in range(n.max_edits + 1)
            ]
            for n in notices
        ]
        seed_index = defaultdict(list)
        for notice_index, notice in enumerate(notices):
            n_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed_index[notice.phrase[start:end]].append((notice_index, end))
        self._seeds = ahocorasick.Automaton()
        for seed, postings in seed_index.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def matches(self, text: str) -> list[_Match]:
        hits = self._seeds.iter(text) if self.notices else ()
        candidates = {
            (notice_index, last + 1 - end)
            for last, postings in hits
            for notice_index, end in postings
        }
        verified = {self._verify(text, *candidate) for candidate in candidates} - {None}
        selected, covered_offsets = [], defaultdict(set)
        for match in sorted(verified):
            span = range(match.start, match.end)
            if not match.edits or covered_offsets[match.notice].isdisjoint(span):
                covered_offsets[match.notice].update(span)
                selected.append(match)
        return sorted(selected, key=lambda match: (match.start, match.notice))

    def _verify(self, text: str, notice_index: int, start: int) -> _Match | None:
        """Return the match with the fewest edits near the start implied by a seed hit, if any."""
        notice = self.notices[notice_index]
        padding = notice.max_edits + 1
        window_start = max(start - padding, 0)
        window = text[window_start : start + len(notice.phrase) + padding]
        for edits, pattern in enumerate(self._patterns[notice_index]):
            if match := pattern.search(window):
                return _Match(
                    edits,
                    window_start + match.start(),
                    window_start + match.end(),
                    notice_index,
                )
        return None


@cache
def _get_scanner(notices: tuple[Notice, ...]) -> _Scanner:
    return _Scanner(notices)


def _locate_notices(
    scanner: _Scanner, words: Words, text_index: int, text: str
) -> Iterator[dict]:
    word_index, cursor = 0, 1
    for match in scanner.matches(text):
        word_index = word_index + text.count(" ", cursor, match.start)
        cursor = match.start
        n_words = 1 + text.count(" ", match.start, match.end)
        batch_word_index = words.first[text_index] + word_index
        text_start = words.text_starts[text_index]
        notice = scanner.notices[match.notice]
        yield {
            "label": notice.label,
            "phrase": notice.phrase,
            "edits": match.edits,
            "first_word": word_index,
            "n_words": n_words,
            "byte_start": words.starts[batch_word_index] - text_start,
            "byte_end": words.ends[batch_word_index + n_words - 1] - text_start,
        }
