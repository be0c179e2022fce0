"""Token counts of whole texts under a public tokenizer."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.text_hash import chunks

# No split pattern in use joins a character with white space after it, so texts may be cut there.
_PIECE = re.compile(r"[ \t\n\r\f\v]*[^ \t\n\r\f\v]+|[ \t\n\r\f\v]+")
BATCH_BYTES = 256 << 10
REMEMBERED = 400_000


class _Counter:
    """Counts tokens piece by piece and remembers the pieces met most recently."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def counts(self, texts: list[str]) -> list[int]:
        pieces = [_PIECE.findall(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn(list(set(chain.from_iterable(pieces)) - self.known.keys()))
        return [sum(map(self.known.__getitem__, p)) for p in pieces]

    def _learn(self, new: list[str]) -> None:
        """Encode in batches of about equal size in bytes and keep only the lengths."""
        start = size = 0
        for end, piece in enumerate(new, 1):
            size += len(piece)
            if size >= BATCH_BYTES or end == len(new):
                found = self.tokenizer.encode_batch_fast(new[start:end], add_special_tokens=False)
                self.known.update(zip(new[start:end], map(len, found)))
                start, size = end, 0


@lru_cache(maxsize=2)
def _counter(path: str) -> _Counter:
    return _Counter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens of every text, as the `tokenizers` file at the path `tokenizer` counts them.

    No begin, end or other special token is added; their strings inside a text
    are handled as the file says.  Returns the id, n_bytes (UTF-8), n_tokens and
    over_limit (more than `limit` tokens).  Null and empty texts have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            for part in chunks(batch, size=4 << 20):
                tokens = pa.array(counter.counts(part["text"].to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pc.binary_length(part["text"]).cast(pa.int64()), tokens, pc.greater(tokens, limit)],
                    ["id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
            .mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("id", id_column))
