"""Token counts of whole texts by a compiled finite-state transducer.

White space always ends a token, so the tokenizer is a transducer over the
stretches between spaces: reading one emits a fixed number of tokens and
returns to the start state. A transition is compiled by the tokenizer itself
when its stretch is first met, and read from the table afterwards.

A long text is read in chunks cut anywhere. A chunk maps the state before it
(an unfinished stretch) to a count and the state after it; such maps compose
associatively, whatever the cuts.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.batches import text_slices

# Transitions a worker keeps before it compiles afresh.
_KEPT_TRANSITIONS = 1_000_000
# A stretch longer than this is counted but not kept.
_KEPT_CHARS = 64
_CHUNK_CHARS = 1_000_000


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk does to the state. ``tail`` is None if the chunk holds no
    space; then it only lengthens the unfinished stretch by ``head``."""

    head: str
    inner: int = 0
    tail: str | None = None


class TokenTransducer:
    """Counts tokens with a serialized tokenizer (the JSON of `tokenizers`)."""

    def __init__(self, definition: str):
        self.definition = definition
        self._tokenizer = None

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "_tokenizer": None}

    def _compile(self, stretches: list[str]) -> dict[str, int]:
        if self._tokenizer is None:
            import os

            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
            from tokenizers import Tokenizer

            self._tokenizer = Tokenizer.from_str(self.definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self._transitions: dict[str, int] = {"": 0}
        encoded = self._tokenizer.encode_batch_fast(stretches, add_special_tokens=False)
        return dict(zip(stretches, map(len, encoded)))

    def emitted(self, stretches: list[str]) -> int:
        """The tokens that reading complete stretches emits."""
        if self._tokenizer is None or len(self._transitions) > _KEPT_TRANSITIONS:
            self._compile([])
            self._transitions = {"": 0}
        known = self._transitions
        new = self._compile(list(set(stretches).difference(known)))
        known.update(new)
        total = sum(map(known.__getitem__, stretches))
        for stretch in new:
            if len(stretch) > _KEPT_CHARS:
                del known[stretch]
        return total

    def read(self, chunk: str) -> ChunkMap:
        head, *rest = chunk.replace("\n", " ").split(" ")
        return ChunkMap(head, self.emitted(rest[:-1]), rest[-1]) if rest else ChunkMap(head)

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of ``a`` followed by ``b``."""
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.inner, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.inner, a.tail + b.head)
        return ChunkMap(a.head, a.inner + self.emitted([a.tail + b.head]) + b.inner, b.tail)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        whole = self.read(text[:_CHUNK_CHARS])
        for start in range(_CHUNK_CHARS, len(text), _CHUNK_CHARS):
            whole = self.compose(whole, self.read(text[start : start + _CHUNK_CHARS]))
        return whole.inner + self.emitted([whole.head, whole.tail or ""])


def count_tokens(docs: DataFrame, text: str, definition: str, name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text, as the tokenizer
    counts it without added begin or end tokens, truncation or padding. Its
    special strings inside a text are special tokens. An absent text has none.

    ``definition`` is the content of a tokenizer file that drops white space.
    """
    transducer = docs.sparkSession.sparkContext.broadcast(TokenTransducer(definition))

    @F.arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array([transducer.value.count(t) for part in text_slices(texts) for t in part], pa.int64())

    return docs.withColumn(name, tokens(text))
