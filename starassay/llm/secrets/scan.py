"""Detect and redact secrets in documents."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starassay.llm.secrets.decoders import DECODERS, Decoder
from starassay.llm.secrets.layers import decode_layers
from starassay.llm.secrets.rules import RULES, Rule
from starassay.llm.tasks import Columns, add_text_derived_columns

# Finding kind reported for encoded data that is too large to scan.
OVERSIZED = "oversized"

# Output limit for a trial decode, which detects encodings that have no signature.
_TRIAL_BYTES = 2**19
_FINDINGS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long, encodings: array<string>>>"


@dataclass(frozen=True)
class Scanner:
    """Secret scanner with configurable detection rules and decoders.

    Attributes:
        spare_bytes, growth: Guard against decompression bombs. All layers of a text share a budget
            of ``spare_bytes`` plus ``growth`` times the text size. A section that exceeds the
            budget is reported in full as ``OVERSIZED``, so it is never treated as clean.
    """

    rules: Sequence[Rule] = RULES
    decoders: Sequence[Decoder] = DECODERS
    spare_bytes: int = 2**26
    growth: int = 32

    def __post_init__(self) -> None:
        if not self.rules:
            raise ValueError("there are no rules to scan by")

    def findings(self, texts: pa.Array) -> Columns:
        """Scan a batch for secrets, prefiltering candidate texts with a single regex pass."""
        is_candidate = pc.match_substring_regex(texts, self._any_sign.pattern)
        secrets = [[]] * len(texts)
        for row in pc.indices_nonzero(is_candidate).to_pylist():
            secrets[row] = self.secrets_in(texts[row].as_py())
        return {"secrets": secrets}

    def secrets_in(self, text: bytes) -> list[tuple[str, int, int, list[str]]]:
        """Return ``(kind, start, end, encodings)`` for each finding in a UTF-8 text."""
        matches = {}
        byte_budget = self.spare_bytes + self.growth * len(text)
        for layer in decode_layers(
            text, self.decoders, byte_budget, self._is_promising
        ):
            if layer.is_oversized:
                spans = [(len(self.rules), (0, len(layer.content)))]
            else:
                rules = enumerate(self.rules)
                spans = (
                    (kind_idx, span)
                    for kind_idx, rule in rules
                    for span in rule.spans(layer.content)
                )
            for kind_idx, span in spans:
                start, end = layer.in_text(*span)
                matches.setdefault((start, kind_idx, end), layer.encodings)

        kinds = [*(rule.kind for rule in self.rules), OVERSIZED]
        continuation_offsets = np.flatnonzero(
            np.frombuffer(text, np.uint8) & 0xC0 == 0x80
        )

        def to_char_offset(byte_offset: int) -> int:
            return byte_offset - int(continuation_offsets.searchsorted(byte_offset))

        return [
            (kinds[kind_idx], to_char_offset(start), to_char_offset(end), encodings)
            for (start, kind_idx, end), encodings in sorted(matches.items())
        ]

    def _is_promising(self, content: bytes) -> bool:
        trial_decoders = (decoder for decoder in self.decoders if not decoder.sign)
        trial_results = (
            any(decoder.decode(content, lambda: _TRIAL_BYTES))
            for decoder in trial_decoders
        )
        return bool(self._any_sign.search(content)) or any(trial_results)

    @cached_property
    def _any_sign(self) -> re.Pattern[bytes]:
        patterns = [rule.pattern for rule in self.rules] + [
            decoder.sign for decoder in self.decoders
        ]
        return re.compile(
            "|".join(f"(?:{pattern})" for pattern in patterns if pattern).encode()
        )


_DEFAULT_SCANNER = Scanner()


def scan_secrets(docs: DataFrame, scanner: Scanner = _DEFAULT_SCANNER) -> DataFrame:
    """Add a ``secrets`` column with the rule matches in each full text and all its decoded layers.

    Each finding has a ``kind``, a zero-based ``start`` and exclusive ``end`` in code points, and
    the enclosing ``encodings``, outermost first. For an encoded secret, the span covers the source
    text it was decoded from. Findings are sorted by start, rule order and end. They may overlap,
    but duplicates across layers are reported once, for the shallowest layer.

    Null and empty texts have no findings, and empty input returns no rows. Rows are scanned
    independently, including duplicates, without a shuffle. An existing ``secrets`` column is
    replaced; all other columns are preserved.
    """
    return add_text_derived_columns(docs, scanner.findings, _FINDINGS_SCHEMA)


def redact_secrets(findings: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Replace each run of overlapping ``secrets`` with ``placeholder``. Null texts stay null."""

    def redact(text: str | None, secrets: list[dict]) -> str | None:
        if not secrets:
            return text
        clean_parts, cursor = [], 0
        for secret in secrets:
            if not clean_parts or secret["start"] > cursor:
                clean_parts.append(text[cursor : secret["start"]])
            cursor = max(cursor, secret["end"])
        return placeholder.join([*clean_parts, text[cursor:]])

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        return pa.array(
            map(redact, texts.to_pylist(), secrets.to_pylist()), pa.string()
        )

    # Most texts have no secrets, so avoid sending those to the Python worker.
    text_to_redact = F.expr("IF(size(secrets) > 0, make_valid_utf8(text), NULL)")
    return findings.withColumn(
        "text", F.coalesce(redact_udf(text_to_redact, "secrets"), "text")
    )
