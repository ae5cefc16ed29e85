"""Token ids of whole documents, cut into pieces that fit a training sequence."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
#: Words whose ids a worker remembers; it starts afresh when it has seen more.
REMEMBERED_WORDS = 400_000

#: A word of letters that lower-casing and Unicode composition leave as they are, with the
#: punctuation mark that may follow it. Other words go through the tokenizer's own steps.
_PLAIN = re.compile("([a-zß-öø-ÿ]+)([.,;:!?]?)")
_BYTE_LETTERS = {c: "".join(map(chr, chr(c).encode())) for c in range(0xDF, 0x100)}
#: Bytes outside these ranges stand for themselves in a byte-level vocabulary; the others are
#: numbered from 256 on in byte order.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_STAND_INS = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
#: Characters that str.split() takes for white space and the tokenizer doesn't.
_CONTROL = re.compile("[\x1c-\x1f]")


def default_tokenizer() -> str:
    """The word-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordIds(dict):
    """Little-endian 32-bit token ids of each white-space separated word, worked out once."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if plain := _PLAIN.fullmatch(word.lower()):
            letters, mark = plain.groups()
            if not letters.isascii():
                letters = letters.translate(_BYTE_LETTERS).translate(_STAND_INS)
            ids = [t.id for t in self.model.tokenize(letters)]
            if mark:
                ids.append(self.model.token_to_id(mark + "</w>"))
            found = array("I", ids).tobytes()
        else:
            found = self.whole(word)
        self[word] = found
        return found

    def of(self, text: str) -> bytes:
        if _CONTROL.search(text) or any(token in text for token in self.special):
            return self.whole(text)
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(1)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def tokenized_pieces(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """Cut each document's token ids, closed by the end id, into pieces of ``capacity`` tokens.

    Returns doc_id, piece (from 0), start, length and ids_crc32 of the little-endian ids, plus the
    ids themselves as array ``ids`` if asked for. A null or empty text is one piece holding the
    end id alone. Only texts above the capacity are cut.
    """
    path = tokenizer or default_tokenizer()
    end = np.array([END_ID], "<u4").tobytes()
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema(fields + [("ids", pa.list_(pa.int64()))] * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(path)
        step = 4 * capacity
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.of(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<u4").astype(np.int64)) if with_ids else row)
                    held += len(part) if with_ids else 0
                    if held > 16 << 20:
                        yield _batch(rows, schema)
                        rows, held = [], 0
            yield _batch(rows, schema)

    ddl = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(cut, ddl + ", ids array<long>" * with_ids)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)
