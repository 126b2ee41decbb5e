"""Token counts of the sections of a document, from one encoding of the whole.

Encoding every section by itself gives other tokens than the whole document has, and costs
more. Here a document is encoded once. Each token covers a span of the text, and is counted
for the section that holds the token's first character. Sections are the lines of the text;
the line feed at the end of a line belongs to that line. Counts of the sections therefore
always add up to the count of the document.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from marketlens.llm import text_arrays as T

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that the vocabulary was made with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_BLANK = re.compile(r"\s{5000,}")

_made: dict[bytes, tuple[tiktoken.Encoding, np.ndarray]] = {}


def read_ranks(folder: str | None = None, name: str = VOCABULARY_FILE) -> bytes:
    """A file of token ranks; the folder defaults to ``TOKENIZER_DIR``. It is read once where
    the job starts and sent to the executors (a file of about one MB)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder, and the number of bytes of each token."""
    if ranks not in _made:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        sizes = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            sizes[rank] = len(token)
        _made[ranks] = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}), sizes
    return _made[ranks]


def _encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Tokens of a text. The encoder's own splitting fails on very long runs of white space, so
    those are cut out as the pattern would: all but the last character, if text follows."""
    ids, done = [], 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[done : run.start()])
        ids += encoding._encode_single_piece(text[run.start() : end])
        done = end
    return ids + encoding.encode_ordinary(text[done:])


def count_sections(text: str, ranks: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    """Tokens of the text, and for each line its characters and tokens."""
    encoding, sizes = _encoding(ranks)
    token_bytes = sizes[np.array(_encode(encoding, text), np.int64)]
    raw = np.frombuffer(text.encode(), np.uint8)
    line_starts = np.concatenate([[0], np.flatnonzero(raw == 10) + 1])
    if len(line_starts) > 1 and line_starts[-1] == len(raw):
        line_starts = line_starts[:-1]  # the last line feed ends a line and opens none
    # A token may start within a character; it belongs to the section of that character.
    token_starts = np.cumsum(token_bytes) - token_bytes
    section = np.searchsorted(line_starts, token_starts, "right") - 1
    characters = np.add.reduceat(T.code_points(raw), line_starts, dtype=np.int64) if len(raw) else np.zeros(1, np.int64)
    return len(token_bytes), characters, np.bincount(section, minlength=len(line_starts))


def section_token_counts(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_tokens`` and ``sections`` (an array of characters and tokens per line) of
    every row. An empty or null text has one empty section. Strings of special tokens are
    ordinary text here."""
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [count_sections(x.as_py() or "", sent.value) for x in batch.column(1)]
        offsets = np.concatenate([[0], np.cumsum([len(n) for _, n, _ in found])]).astype(np.int32)
        counts = [pa.array(np.concatenate([x[i] for x in found]).astype(np.int32)) for i in (1, 2)]
        sections = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(counts, ["n_chars", "n_tokens"]))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _, _ in found], pa.int64()), sections], [key, "n_tokens", "sections"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(T.map_batches(run), f"`{key}` {kind}, n_tokens long, sections array<struct<n_chars:int,n_tokens:int>>")
