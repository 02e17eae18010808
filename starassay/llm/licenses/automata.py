"""Compile templates in SPDX-style markup into word-level finite automata.

- Literal text is required. Case, punctuation and whitespace are ignored.
- ``<<beginOptional>> ... <<endOptional>>`` matches zero or one times, and
  ``<<beginRepeat>> ... <<endRepeat>>`` matches zero or more times. Both can be nested.
- ``<<var;name="holder";match=".+">>`` is a variable: ``.+`` matches one or more words with no upper
  limit, ``.*`` matches zero or more, and ``this|that one`` matches one of the alternatives.
- ``<<notBefore;match="this|that">>`` is a negative lookahead: it consumes no input and fails if
  the next word is one of those listed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from enum import Enum

import numpy as np
import pyarrow as pa

from starassay.llm.arrays import concat_ranges, run_start_mask
from starassay.llm.words import TokenizedTexts

# Sentinel appended to every text. Words that appear in no template are encoded as -1.
END_OF_TEXT = -2

_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
_REGION_TAG = re.compile(r"(begin|end)(Optional|Repeat)\b")
_PATTERN_TAG = re.compile(r'(var|notBefore);(?:.*;)?\s*match="([^"]*)"', re.DOTALL)
_LITERAL_ALTERNATIVES = re.compile(r"[\w\s|,'-]*")
# A match attempt is packed into one integer: current position * _ONE_WORD + start position.
_ONE_WORD = 2**32


class _SpecialLabel(Enum):
    """Edge labels for epsilon (``NOTHING``) and wildcard (``ANY_WORD``) transitions."""

    NOTHING = 0
    ANY_WORD = 1


_EdgeLabel = bytes | frozenset[bytes] | _SpecialLabel


class Automaton:
    """A nondeterministic finite automaton (NFA) that starts in state 0 and may contain cycles."""

    def __init__(self, markup: str) -> None:
        self._edges: list[list[tuple[_EdgeLabel, int]]] = [[]]
        # States with a wildcard self-loop.
        self._loops: set[int] = set()
        self._final = self._compile(markup)
        self._openings = self._first_words()

    @property
    def words(self) -> set[bytes]:
        """The template's vocabulary, including words in negative lookaheads."""
        labels = [label for edges in self._edges for label, _ in edges]
        lookaheads = [label for label in labels if isinstance(label, frozenset)]
        return {label for label in labels if isinstance(label, bytes)}.union(
            *lookaheads
        )

    def matches(
        self, token_ids: np.ndarray, word_to_id: Mapping[bytes, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end positions of all matches that contain no shorter match.

        ``token_ids`` holds one id per word, with ``END_OF_TEXT`` after each document. All match
        attempts advance together. Only the latest-starting attempt is kept per state and position,
        so the cost is linear in the text length even when many attempts pass through one wildcard.
        """
        visited = defaultdict(lambda: np.empty(0, np.int64))
        pending = defaultdict(list)
        for word, target in self._openings:
            if len(starts := np.flatnonzero(token_ids == word_to_id[word])):
                pending[target].append((starts + 1) * _ONE_WORD + starts)
        while pending:
            state = min(pending)
            attempts = _keep_latest_attempts(
                np.concatenate([visited[state], *pending.pop(state)])
            )
            if state in self._loops:
                attempts = _apply_wildcard_loop(attempts, token_ids)
            new_attempts = np.setdiff1d(attempts, visited[state], assume_unique=True)
            visited[state] = attempts
            for label, target in self._edges[state]:
                if len(
                    advanced := _apply_transition(
                        new_attempts, label, token_ids, word_to_id
                    )
                ):
                    pending[target].append(advanced)
        ends, starts = np.divmod(visited[self._final], _ONE_WORD)
        is_minimal = run_start_mask(np.maximum.accumulate(starts))
        return starts[is_minimal], ends[is_minimal]

    def _first_words(self) -> list[tuple[bytes, int]]:
        states, initial_transitions = [0], []
        for state in states:
            if state == self._final:
                raise ValueError("a template needs mandatory wording")
            for label, target in self._edges[state]:
                if isinstance(label, bytes):
                    initial_transitions.append((label, target))
                elif label is not _SpecialLabel.NOTHING or target in self._loops:
                    raise ValueError(
                        "a template must begin with wording, not with any text"
                    )
                elif target not in states:
                    states.append(target)
        return initial_transitions

    def _compile(self, markup: str) -> int:
        state, open_regions = 0, []
        for index, part in enumerate(_TAG.split(markup)):
            region = _REGION_TAG.match(part)
            if index % 2 == 0:
                state = self._wording(state, part)
            elif region and region[1] == "begin":
                state = self._after(state, _SpecialLabel.NOTHING)
                open_regions.append((region[2], state))
            elif region and open_regions and open_regions[-1][0] == region[2]:
                region_type, entry_state = open_regions.pop()
                if region_type == "Repeat":
                    self._edges[state].append((_SpecialLabel.NOTHING, entry_state))
                state = self._either([entry_state, state])
            elif tag := _PATTERN_TAG.match(part):
                state = self._patterned(state, *tag.groups())
            else:
                raise ValueError(f"unexpected <<{part}>> in a template")
        if open_regions:
            raise ValueError("a region is never closed")
        return state

    def _patterned(self, state: int, tag_type: str, pattern: str) -> int:
        if tag_type == "var" and pattern in (".+", ".*"):
            loop_state = self._after(
                state,
                _SpecialLabel.ANY_WORD if pattern == ".+" else _SpecialLabel.NOTHING,
            )
            self._loops.add(loop_state)
            return loop_state
        if not _LITERAL_ALTERNATIVES.fullmatch(pattern):
            raise ValueError(
                f"{pattern!r} is neither .+ nor .* nor a choice of wordings"
            )
        if tag_type == "notBefore":
            return self._after(state, frozenset(_tokenize(pattern)))
        return self._either(
            [self._wording(state, literal) for literal in pattern.split("|")]
        )

    def _wording(self, state: int, literal: str) -> int:
        for word in _tokenize(literal):
            state = self._after(state, word)
        return state

    def _after(self, state: int, label: _EdgeLabel) -> int:
        self._edges[state].append((label, target := len(self._edges)))
        self._edges.append([])
        return target

    def _either(self, states: list[int]) -> int:
        target = self._after(states[0], _SpecialLabel.NOTHING)
        for state in states[1:]:
            self._edges[state].append((_SpecialLabel.NOTHING, target))
        return target


def _tokenize(text: str) -> list[bytes]:
    words = TokenizedTexts(pa.array([text]))
    return words.vocabulary.take(words.ids).to_pylist()


def _keep_latest_attempts(attempts: np.ndarray) -> np.ndarray:
    """Sort and deduplicate attempts by position, keeping the one with the latest start."""
    attempts = np.sort(attempts)
    return attempts[np.append(np.diff(attempts // _ONE_WORD) > 0, True)]


def _apply_wildcard_loop(attempts: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
    """Expand a wildcard self-loop to the end of each attempt's document in one vectorised step."""
    positions, starts = np.divmod(attempts, _ONE_WORD)
    doc_ends = np.flatnonzero(token_ids == END_OF_TEXT)
    attempt_doc_ends = doc_ends[np.searchsorted(doc_ends, positions)]
    lengths = (
        np.minimum(attempt_doc_ends + 1, np.append(positions[1:], len(token_ids)))
        - positions
    )
    latest_starts = np.repeat(np.maximum.accumulate(starts), lengths)
    return concat_ranges(positions, lengths) * _ONE_WORD + latest_starts


def _apply_transition(
    attempts: np.ndarray,
    label: _EdgeLabel,
    token_ids: np.ndarray,
    word_to_id: Mapping[bytes, int],
) -> np.ndarray:
    """Return the attempts that satisfy ``label``, advanced past any word it consumes."""
    if label is _SpecialLabel.NOTHING:
        return attempts
    next_ids = token_ids[attempts // _ONE_WORD]
    if isinstance(label, frozenset):
        return attempts[~np.isin(next_ids, [word_to_id[word] for word in label])]
    is_match = (
        next_ids != END_OF_TEXT
        if label is _SpecialLabel.ANY_WORD
        else next_ids == word_to_id[label]
    )
    return attempts[is_match] + _ONE_WORD
