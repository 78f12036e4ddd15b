"""Token counts of whole texts under a given tokenizer file.

Tokenizing the same words again and again is most of the cost of counting tokens, so texts are
split at safe boundaries and each distinct piece is encoded once per worker. A boundary is safe
where white space follows a character that isn't white space: the split patterns of byte-level and
word-level BPE tokenizers let a token start with white space but never hold any after its start, so
the tokens of a text are those of its pieces, one after the other. Tokenizers that declare special
tokens holding white space get whole texts instead.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text import slices
from larder.sources.tables import read_table

# Unicode white space, as the tokenizers' patterns understand it.
_SPACE = "\t-\r \x85\xa0" + "".join(map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def read_tokenizer(path: str) -> str:
    """The definition held by a tokenizer's .json file, to be sent to the executors (about 2 MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of the pieces it has seen.

    Ids are little-endian unsigned 32-bit integers. Work goes in batches balanced by size:
    ``text_chars`` of texts are split at a time, and new pieces are encoded ``batch_chars`` at a time. The
    memory is cleared once it holds ``memory`` pieces; pieces over 64 characters are too rare to repeat
    and are dropped after each batch.
    """

    def __init__(self, definition: str, memory=600_000, text_chars=4_000_000, batch_chars=200_000):
        self.tokenizer = _tokenizer(definition)
        self.memory, self.text_chars, self.batch_chars = memory, text_chars, batch_chars
        self.known: dict[str, bytes] = {}
        special = self.tokenizer.get_added_tokens_decoder().values()
        self.whole = any(t.lstrip or t.rstrip or re.search(f"[{_SPACE}]", t.content) for t in special)
        first, second, both = (self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("a", " b", "a\n b"))
        lone = self.tokenizer.normalizer is None and both[: len(first)] == first and both[len(first) + 1 :] == second
        # The id of a line feed, if it always is a token of its own between a word and the next.
        self.line_feed = both[len(first)] if lone else None

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        for start, end in slices([len(t) for t in texts], self.text_chars):
            pieces = [[t] if self.whole else _PIECE.findall(t) for t in texts[start:end]]
            if len(self.known) > self.memory:
                self.known.clear()
            new = set().union(*pieces).difference(self.known)
            # Words have one blank before them at most.
            words = [p for p in new if (p[1:2] if p[0] == " " else p[0]).strip()] if self.line_feed is not None else []
            others = list(new.difference(words))
            for group, encode in ((words, self._encode_words), (others, self._encode)):
                for i, j in slices([len(p) for p in group], self.batch_chars):
                    self.known.update(zip(group[i:j], encode(group[i:j])))
            for p in pieces:
                yield b"".join(map(self.known.__getitem__, p))
            for p in [p for p in new if len(p) > 64]:
                del self.known[p]

    def _encode(self, pieces: list[str]) -> list[bytes]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
        ends = [4 * n for n in accumulate(map(len, found))]
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words as the lines of one text, which is quicker than one by one."""
        ids = self.tokenizer.encode_batch_fast(["\n".join(words)], add_special_tokens=False)[0].ids
        ids = np.array(ids, "<u4")
        ends = (4 * np.flatnonzero(ids == self.line_feed)).tolist()
        if len(ends) != len(words) - 1:
            return self._encode(words)
        ids = ids.tobytes()
        return [ids[a:b] for a, b in zip([0, *(e + 4 for e in ends)], [*ends, len(ids)])]


def count_tokens(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The size of every text in UTF-8 bytes and in tokens, special tokens added by none.

    Returns ``id_col, n_bytes, n_tokens``, one row per input row and in its order. Null texts count
    as empty: 0 bytes, 0 tokens. Repeated rows each get a row; null ids and other columns play no
    part. Texts are read whole, whatever their length, and only the lengths leave the function.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def lengths(batches):
        encoder = PieceEncoder(definition)
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            counts = [len(ids) // 4 for ids in encoder(texts)]
            sizes = [len(t.encode()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                names=["id", "n_bytes", "n_tokens"],
            )

    counted = docs.select(id_col, text_col).mapInArrow(lengths, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, limit: int = 2048
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(read_table(spark, tables_dir, "documents"), read_tokenizer(path))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
