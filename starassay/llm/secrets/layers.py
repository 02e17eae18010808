"""Decode the nested encodings in a text until no new layers are found."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from xxhash import xxh3_128_digest

from starassay.llm.secrets.decoders import DecodedSegment, Decoder, Span


@dataclass(frozen=True, eq=False)
class Layer:
    """The original text, or a decoded segment of the parent layer ``outer``.

    Attributes:
        is_oversized: The layer exceeded the byte budget, so it may be truncated and is not decoded
            further.
    """

    decoded: DecodedSegment
    outer: Layer | None = None
    encoding: str = ""
    is_oversized: bool = False

    @property
    def content(self) -> bytes:
        """The decoded bytes of this layer."""
        return self.decoded.content

    @property
    def encodings(self) -> list[str]:
        """The chain of encodings leading to this layer, outermost first."""
        return [layer.encoding for layer in self._outwards()][::-1]

    def in_text(self, start: int, end: int) -> Span:
        """Map a span of this layer to its byte span in the original text."""
        for layer in self._outwards():
            start, end = layer.decoded.source(start, end)
        return start, end

    def _outwards(self) -> Iterator[Layer]:
        layer = self
        while layer.outer:
            yield layer
            layer = layer.outer


def decode_layers(
    text: bytes,
    decoders: Sequence[Decoder],
    byte_budget: int,
    predicate: Callable[[bytes], object] = bool,
) -> Iterator[Layer]:
    """Yield the text and all nested layers that satisfy ``predicate``, breadth-first, to any depth.

    Layers are deduplicated by content and source span. This breaks cycles, such as an archive that
    contains itself, and avoids decoding the same escapes in every possible order.

    ``byte_budget`` limits the total size of the decoded layers. A layer that does not fit is
    yielded as oversized and halves the remaining budget, which bounds the work for any number of
    oversized layers.
    """
    worklist = deque([Layer(DecodedSegment(text, lambda *span: span))])
    seen = {(0, len(text), xxh3_128_digest(text))}
    while worklist:
        yield (parent := worklist.popleft())
        for decoder in decoders:
            for decoded in decoder.decode(parent.content, lambda: byte_budget):
                size = len(decoded.content)
                layer = Layer(
                    decoded, parent, decoder.name, is_oversized=size > byte_budget
                )
                byte_budget = (
                    byte_budget // 2 if layer.is_oversized else byte_budget - size
                )
                if layer.is_oversized:
                    yield layer
                elif size and predicate(layer.content):
                    dedup_key = (
                        *layer.in_text(0, size),
                        xxh3_128_digest(layer.content),
                    )
                    if dedup_key not in seen:
                        seen.add(dedup_key)
                        worklist.append(layer)
