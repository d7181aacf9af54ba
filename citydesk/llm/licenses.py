"""Detect licence texts and notices using the Dice coefficient over word bigrams.

A licence is usually a small part of a document, so templates are compared with passages. A passage
with bigram set A can reach coefficient t against template B only if |A| is between t / (2 - t) and
(2 - t) / t times |B|, and the overlap meets the same lower bound. The lower bound prunes nearly all
templates for a text up front, and the upper bound limits the candidate passages.

Notices for different licences may differ by a single word, which barely affects the coefficient. A
passage must therefore also contain its template's licence name and version, in any order.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise, product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.llm.arrays import text_udf
from citydesk.llm.license_templates import RESERVED, TERMS, Template, default_templates

_WORD_PATTERN = re.compile(r"[^\W_]+")
_ALTERNATIVES_PATTERN = re.compile(r"[^\W_]+(?:\|[^\W_]+)*")
_TOLERANCE = 1e-9

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "terms": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "dice": pa.float64(),
    }
)
_MATCHES_DDL = (
    "array<struct<license: string, terms: string, start: int, end: int, dice: double>>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None, threshold: float = 0.8
) -> DataFrame:
    """Scan ``text`` for licences and add the following columns, without a shuffle.

    - ``license_matches``: matching passages in text order, with license, terms, start and end (code
      point offsets, end exclusive) and dice. Matching ignores case and punctuation and treats
      "licence" as "license". Passages that only mention licence compatibility have null terms.
    - ``licenses``: the sorted, distinct identifiers of matches with non-null terms.
    - ``license_terms``: the most restrictive terms granted, or null if no match has terms.
      ``reserved`` applies only if nothing is granted, since many licences begin with that phrase.

    When passages overlap, the highest score (shared bigram count times dice) is kept, with ties
    broken by passage position and then template order. Texts are never truncated, and null or empty
    texts have no matches. Returns one row per input row, including duplicates, so empty input gives
    empty output. Existing columns with these three names are overwritten; all others are preserved.
    """
    matcher = _Matcher(
        default_templates() if templates is None else templates, threshold
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(matcher.matches, texts.to_pylist()), pa.list_(_MATCH_TYPE))

    matches = F.col("license_matches")
    matches_with_terms = F.filter(matches, lambda match: match.terms.isNotNull())
    terms_by_precedence = F.lit(
        [*(terms for terms in TERMS[::-1] if terms != RESERVED), RESERVED]
    )
    return docs.withColumn(
        "license_matches", text_udf(scan_batch, _MATCHES_DDL)("text")
    ).withColumns(
        {
            "licenses": F.sort_array(F.array_distinct(matches_with_terms.license)),
            "license_terms": F.get(
                F.array_intersect(terms_by_precedence, matches_with_terms.terms), 0
            ),
        }
    )


def _normalize(text: str) -> str:
    """Lowercase the text and normalize "licence" to "license", preserving character offsets."""
    return text.replace("İ", "i").lower().replace("licenc", "licens")


def _tokenize(text: str) -> list[str]:
    return _WORD_PATTERN.findall(_normalize(text))


class _CompiledTemplate(NamedTuple):
    template: Template
    bigrams: frozenset
    required: list[frozenset]  # a passage must contain a word from each set
    excluded: frozenset  # bigrams that indicate a different licence
    least: int
    most: int

    def is_named_by(self, words: set) -> bool:
        return not any(map(words.isdisjoint, self.required))


class _Matcher:
    def __init__(self, templates: Sequence[Template], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._threshold = threshold - _TOLERANCE
        min_size_ratio = self._threshold / (2 - self._threshold)
        self._templates = []
        self._holders = defaultdict(list)
        for template_index, template in enumerate(templates):
            bigrams = frozenset(pairwise(_tokenize(template.text)))
            required = [
                frozenset(_tokenize(group))
                for group in _ALTERNATIVES_PATTERN.findall(template.required)
            ]
            excluded = frozenset(
                product(chain(*required), _tokenize(template.excluded))
            )
            bounds = math.ceil(len(bigrams) * min_size_ratio), math.floor(
                len(bigrams) / min_size_ratio
            )
            self._templates.append(
                _CompiledTemplate(template, bigrams, required, excluded, *bounds)
            )
            for bigram in bigrams:
                self._holders[bigram].append(template_index)
        self._known = frozenset(self._holders)

    def matches(self, text: str) -> list[tuple]:
        text = _normalize(text)
        words = _WORD_PATTERN.findall(text)
        bigrams = list(pairwise(words))
        shared_bigrams = self._known.intersection(bigrams)
        overlap_counts = Counter(
            i for bigram in shared_bigrams for i in self._holders[bigram]
        )
        candidates = [
            i
            for i, count in overlap_counts.items()
            if count >= self._templates[i].least
        ]
        vocabulary = set(words) if candidates else set()
        passages = sorted(
            (-dice * overlap, first, template_index, last, dice)
            for template_index in candidates
            if self._templates[template_index].is_named_by(vocabulary)
            for first, last, overlap, dice in self._passages(
                bigrams, self._templates[template_index]
            )
        )
        if not passages:
            return []
        spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        covered, results = bytearray(len(bigrams)), []
        for _, first, template_index, last, dice in passages:
            if not any(covered[first : last + 1]):
                covered[first : last + 1] = b"\1" * (last + 1 - first)
                license_id, terms, *_ = self._templates[template_index].template
                results.append(
                    (license_id, terms, spans[first][0], spans[last + 1][1], dice)
                )
        return sorted(results, key=lambda match: match[2])

    def _passages(
        self, bigrams: list, template: _CompiledTemplate
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield passages that meet the threshold and outscore shorter ones with the same start."""
        required_words = frozenset().union(*template.required)
        starts = [
            position
            for position, bigram in enumerate(bigrams)
            if bigram in template.bigrams or bigram[0] in required_words
        ]
        # Iterate backwards and reuse the next start's window so repeated bigrams are scanned once.
        window = {}
        for end, first in pairwise([len(bigrams), *reversed(starts)]):
            segment = ((bigrams[position], position) for position in range(first, end))
            window = _first_bigram_positions(
                chain(segment, window.items()), template.most
            )
            if len(template.bigrams.intersection(window)) < template.least:
                continue
            words = set()
            overlap = 0
            best_dice = self._threshold
            for size, (bigram, last) in enumerate(window.items(), 1):
                if bigram in template.excluded:
                    break
                words.update(bigram)
                overlap += bigram in template.bigrams
                dice = 2 * overlap / (size + len(template.bigrams))
                if dice > best_dice and template.is_named_by(words):
                    best_dice = dice
                    yield first, last, overlap, dice


def _first_bigram_positions(occurrences: Iterator[tuple], limit: int) -> dict:
    """Map the first ``limit`` distinct bigrams to the position of their first occurrence."""
    positions = {}
    for bigram, position in occurrences:
        positions.setdefault(bigram, position)
        if len(positions) == limit:
            break
    return positions
