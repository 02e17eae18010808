"""Scan documents for licence texts and notices."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starassay.llm.arrays import (
    lists_from_parent_indices,
    parent_indices_at,
    index_in,
    struct_array,
)
from starassay.llm.licenses.automata import END_OF_TEXT, Automaton
from starassay.llm.licenses.templates import TEMPLATES, Template
from starassay.llm.tasks import Columns, add_text_derived_columns
from starassay.llm.words import TokenizedTexts

_FINDINGS_SCHEMA = """
    n_words long,
    matches array<struct<first_word: long, end_word: long, label: string, confidence: double>>
"""


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Match licence templates against each document's full text and add the results as columns.

    Adds ``n_words``; ``matches``, ordered by start, with zero-based, end-exclusive word offsets;
    ``licenses``, the sorted distinct labels; and ``confidence``, the highest match confidence or 0.
    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A match is
    the shortest span with all of a template's required text, so two licences are never merged.

    Null text is treated as empty, and empty input gives empty output. Every row, including
    duplicates, is scanned independently without a shuffle. Existing columns are preserved unless
    their names collide with the new ones.
    """
    if not templates:
        raise ValueError("there are no templates to scan for")
    summary_columns = {
        "licenses": F.expr("array_sort(array_distinct(matches.label))"),
        "confidence": F.expr("coalesce(array_max(matches.confidence), 0)"),
    }
    return add_text_derived_columns(
        docs, _Scanner(templates).findings, _FINDINGS_SCHEMA
    ).withColumns(summary_columns)


class _Scanner:
    """Matches texts against compiled templates using a shared word-to-id mapping."""

    def __init__(self, templates: Sequence[Template]) -> None:
        self._automata = [Automaton(template.markup) for template in templates]
        self._labels = pa.array([template.label for template in templates])
        self._confidences = np.array(
            [template.confidence for template in templates], float
        )
        template_words = sorted(
            set().union(*(automaton.words for automaton in self._automata))
        )
        self._symbols = {word: token_id for token_id, word in enumerate(template_words)}

    def findings(self, texts: pa.Array) -> Columns:
        words = TokenizedTexts(texts)
        template_words = pa.array(self._symbols.keys(), words.vocabulary.type)
        token_ids, offsets = words.padded(
            index_in(words.vocabulary, template_words)[words.ids], END_OF_TEXT
        )
        spans = [
            automaton.matches(token_ids, self._symbols) for automaton in self._automata
        ]
        template_indices = np.repeat(
            np.arange(len(spans)), [len(starts) for starts, _ in spans]
        )
        starts, ends = np.hstack(spans)

        order = np.argsort(starts, kind="stable")
        doc_indices = parent_indices_at(offsets, starts[order])
        matches = struct_array(
            first_word=starts[order] - offsets[doc_indices],
            end_word=ends[order] - offsets[doc_indices],
            label=self._labels.take(template_indices[order]),
            confidence=self._confidences[template_indices[order]],
        )
        return {
            "n_words": words.counts,
            "matches": lists_from_parent_indices(matches, doc_indices, len(texts)),
        }
