"""Detect licence notices by dictionary compression and confirm them by word-level alignment.

A passage that contains a notice compresses much better with that notice as the dictionary. This ranks the templates
cheaply, regardless of line wrapping or edits, but cannot filter them: a short notice saves too few bytes for that.
Alignment is skipped only if a template's word overlap is too low to reach the threshold or beat the best match so far.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.batches import add_text_columns, cache_per_worker
from logweir.llm.license_texts import LICENSE_CUE_PATTERN, TEMPLATES, LicenseTemplate

FINDINGS_SCHEMA = (
    "findings ARRAY<STRUCT<license: STRING, start: BIGINT, end: BIGINT, saved_bytes: INT, similarity: DOUBLE, "
    "confirmed: BOOLEAN, differences: ARRAY<STRUCT<expected: STRING, found: STRING>>>>"
)

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
# Words that change the meaning of a notice: negations and terms that distinguish related licences.
_SIGNIFICANT_WORD_PATTERN = re.compile(
    r"\d+\.[\d.]+|no|not|never|non|without|only|later|lesser|library|affero"
    r"|nc|nd|sa|commercial|noncommercial|noderivatives|sharealike"
)
# Characters of context included in a block on each side of its cues.
_MARGIN = 300


class Finding(NamedTuple):
    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    confirmed: bool
    differences: list[tuple[str, str]]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cue_pattern: str = LICENSE_CUE_PATTERN,
    min_similarity: float = 0.85,
) -> DataFrame:
    """Add or replace the columns `findings` (all notices in `text`) and `licenses` (sorted confirmed licence names).

    Each finding has its span in code points, the bytes saved by its template, the fraction of matching words (at
    least `min_similarity`) and a word-level diff, ignoring case and punctuation. It is confirmed unless it is
    preceded by "not" or differs in a version, a negation or a term that distinguishes licences. Overlapping notices
    resolve to the best match, with ties broken by licence name. Every template must match `cue_pattern`.

    Null or empty text has no findings. Preserves all rows and requires no shuffle.
    """
    if without_cue := [
        template.license
        for template in templates
        if not re.search(cue_pattern, template.text, re.I)
    ]:
        raise ValueError(
            f"no cue would lead to these templates: {', '.join(without_cue)}"
        )
    get_scanner = cache_per_worker(
        documents.sparkSession, lambda: Scanner(templates, cue_pattern, min_similarity)
    )

    def scan_batch(texts: pa.Array) -> dict:
        findings: list[list[Finding]] = [[]] * len(texts)
        for row_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, cue_pattern, ignore_case=True)
        ).to_pylist():
            findings[row_idx] = get_scanner().scan(texts[row_idx].as_py())
        return {"findings": findings}

    confirmed = F.filter("findings", lambda finding: finding["confirmed"])["license"]
    return add_text_columns(documents, FINDINGS_SCHEMA, scan_batch).withColumn(
        "licenses", F.sort_array(F.array_distinct(confirmed))
    )


class Scanner:
    """Licence notice matcher that stores a word list and a raw-dictionary compressor for each template."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        cue_pattern: str,
        min_similarity: float,
    ) -> None:
        self._names = [template.license for template in templates]
        self._wordings = [
            _WORD_PATTERN.findall(template.text.lower()) for template in templates
        ]
        self._cues = re.compile(cue_pattern, re.I)
        self._min_similarity = min_similarity
        self._stride = (
            2 * max((len(template.text) for template in templates), default=0) + _MARGIN
        )
        self._unaided = _build_compressor(bytes(8))
        self._compressors = [
            _build_compressor(_encode_words(words)) for words in self._wordings
        ]
        self._codes = {
            word: code for code, word in enumerate(set().union(*self._wordings))
        }
        self._lengths = np.array([len(words) for words in self._wordings])
        self._uses = np.reshape(
            [self._count(words) for words in self._wordings],
            (len(templates), len(self._codes)),
        )

    def scan(self, text: str) -> list[Finding]:
        """Return the non-overlapping notices in `text`, ordered by start offset."""
        candidates = [
            ranked
            for start, end in self._blocks(text)
            for ranked in self._examine(text, start, end)
        ]
        is_covered = np.zeros(len(text), bool)
        findings = []
        for _, finding in sorted(candidates):
            if not is_covered[finding.start : finding.end].any():
                is_covered[finding.start : finding.end] = True
                findings.append(finding)
        return sorted(findings, key=lambda finding: finding.start)

    def savings(self, words: list[str]) -> np.ndarray:
        """Return the bytes saved by compressing `words` with each template as the dictionary."""
        block = _encode_words(words)
        sizes = [len(compressor.compress(block)) for compressor in self._compressors]
        return len(self._unaided.compress(block)) - np.array(sizes)

    def _count(self, words: list[str]) -> np.ndarray:
        """Return the term frequencies of `words` over the template vocabulary."""
        codes = np.array(
            [self._codes[word] for word in words if word in self._codes], int
        )
        return np.bincount(codes, minlength=len(self._codes))

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans around cues, splitting long ones with enough overlap that any notice fits in one block."""
        spans: list[list[int]] = []
        for cue in self._cues.finditer(text):
            if not spans or cue.start() - _MARGIN > spans[-1][1]:
                spans.append([max(cue.start() - _MARGIN, 0), 0])
            spans[-1][1] = cue.end() + _MARGIN
        for start, end in spans:
            for block_start in range(
                start, max(end - self._stride, start + 1), self._stride
            ):
                yield block_start, min(block_start + 2 * self._stride, end)

    def _examine(
        self, text: str, start: int, end: int
    ) -> Iterator[tuple[int, Finding]]:
        """Yield `(rank, finding)` for the best match in a block, then recurse into the text on either side."""
        if not self._cues.search(text, start, end):
            return
        matches = list(_WORD_PATTERN.finditer(text, start, end))
        words = [match[0].lower() for match in matches]
        # An alignment cannot match more words than the bag-of-words overlap, which bounds its similarity and rank.
        overlaps = np.minimum(self._uses, self._count(words)).sum(axis=1)
        candidates = np.flatnonzero(
            (overlaps > 0) & (overlaps / self._lengths >= self._min_similarity)
        )
        if not len(candidates):
            return
        savings = self.savings(words)
        rank_lower_bounds = self._lengths - 2 * overlaps
        best = None
        for template_idx in candidates[
            np.argsort(-savings[candidates], kind="stable")
        ].tolist():
            if best is None or rank_lower_bounds[template_idx] <= best[0]:
                aligned = self._confirm(
                    template_idx, int(savings[template_idx]), words, matches
                )
                best = min(filter(None, (best, aligned)), default=None)
        if best:
            yield best
            yield from self._examine(text, start, best[1].start)
            yield from self._examine(text, best[1].end, end)

    def _confirm(
        self,
        template_idx: int,
        saved_bytes: int,
        words: list[str],
        matches: list[re.Match],
    ) -> tuple[int, Finding] | None:
        expected = self._wordings[template_idx]
        word_start, word_end = _find_match_span(expected, words)
        edits = SequenceMatcher(
            None, expected, words[word_start:word_end], autojunk=False
        ).get_opcodes()
        n_matched = sum(
            stop - start for tag, start, stop, _, _ in edits if tag == "equal"
        )
        similarity = n_matched / max(len(expected), word_end - word_start)
        if similarity < self._min_similarity:
            return None
        differences = []
        confirmed = "not" not in words[max(word_start - 2, 0) : word_start]
        for _, start, stop, found_start, found_stop in (
            edit for edit in edits if edit[0] != "equal"
        ):
            missing = expected[start:stop]
            extra = words[word_start + found_start : word_start + found_stop]
            differences.append((" ".join(missing), " ".join(extra)))
            if "version" in expected[max(start - 1, 0) : stop] or any(
                map(_SIGNIFICANT_WORD_PATTERN.fullmatch, missing + extra)
            ):
                confirmed = False
        char_span = matches[word_start].start(), matches[word_end - 1].end()
        rank = len(expected) + word_end - word_start - 3 * n_matched
        return rank, Finding(
            self._names[template_idx],
            *char_span,
            saved_bytes,
            similarity,
            confirmed,
            differences,
        )


def _find_match_span(expected: list[str], words: list[str]) -> tuple[int, int]:
    """Find the span of `words` that aligns with `expected`, searching around their longest matching block."""
    longest = SequenceMatcher(
        None, expected, words, autojunk=False
    ).find_longest_match()
    slack = len(expected) // 5 + 1
    low = max(longest.b - longest.a - slack, 0)
    high = longest.b - longest.a + len(expected) + slack
    runs = SequenceMatcher(
        None, expected, words[low:high], autojunk=False
    ).get_matching_blocks()[:-1]
    if not runs:
        return 0, 0
    return max(low + runs[0].b - runs[0].a, 0), min(
        low + runs[-1].b - runs[-1].a + len(expected), len(words)
    )


def _encode_words(words: list[str]) -> bytes:
    """Encode words for compression, with trailing padding because the compressor finds no matches in the last bytes."""
    return f" {' '.join(words)} ".encode() + bytes(range(1, 9))


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level=6, dict_data=raw_dict, write_content_size=False, write_dict_id=False
    )
