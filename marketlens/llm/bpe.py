"""Byte-level BPE encoding and decoding with a public vocabulary file.

A text is cut into words by the vocabulary's split pattern. A word starts as its single
bytes, in an array of parts beside an array with the merge rank of each adjacent pair. The
lowest rank is merged again and again, by deleting one boundary and looking up the ranks of
the two new neighbours. Words are short, so scanning the whole array for the minimum beats
any other structure; runs of letters that go on for hundreds of bytes take a heap instead,
with the same result.
"""


import json
import os
import re
from array import array
from functools import cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from marketlens.llm import text_arrays as T

VOCABULARY_FILE = "byte_bpe_50k.json"

# The split pattern of byte-level BPE vocabularies of this family: L stands for letters, N for
# numbers, S for white space.
SPLIT = "'s|'t|'re|'ve|'m|'ll|'d| ?[L]+| ?[N]+| ?[^SLN]+|[S]+(?![^S])|[S]+"

NO_RANK = 1 << 60
SHORT_WORD = 64
KEPT_WORDS = 150_000
LONG_TEXT = 1_000_000


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


# Characters beyond the 16-bit range of Unicode.
BEYOND = re.compile("[\U00010000-\U0010ffff]")


@cache
def split_pattern(beyond: bool) -> re.Pattern[str]:
    """The split pattern with its classes written out as ranges, with or without characters
    beyond the 16-bit range. The hundreds of ranges there slow every text down, and few need them.

    Which characters are letters or numbers depends on the version of Unicode. The ranges
    come from the library that the vocabulary is made for, so both cut texts alike.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000 if beyond else 0x10000)]))
    out = SPLIT
    for letter, members in (("L", r"\p{L}+"), ("N", r"\p{N}+"), ("S", r"\s+")):
        runs = Split(Regex(members), "removed", invert=True).pre_tokenize_str(every)
        out = out.replace(letter, "".join(f"\\U{ord(run[0]):08x}-\\U{ord(run[-1]):08x}" for run, _ in runs))
    return re.compile(out)


class ByteBpe:
    """Encoder and decoder of one vocabulary (the text of its JSON file)."""

    def __init__(self, vocabulary: str):
        told = json.loads(vocabulary)
        letters = _byte_letters()
        raw = {token: bytes(letters[c] for c in token) for token in told["model"]["vocab"]}
        ids = {raw[token]: number for token, number in told["model"]["vocab"].items()}
        merges = [x.split(" ") if isinstance(x, str) else x for x in told["model"]["merges"]]
        self.bytes_of = {number: text for text, number in ids.items()}
        self.first = [ids[bytes([b])] for b in range(256)]
        # From a pair of adjacent parts to its rank, and from a rank to the part it makes.
        self.ranks = {(ids[raw[a]] << 32) | ids[raw[b]]: rank for rank, (a, b) in enumerate(merges)}
        self.made = [ids[raw[a] + raw[b]] for a, b in merges]
        self.special = {x["content"]: x["id"] for x in told["added_tokens"]}
        self.bytes_of |= {number: text.encode() for text, number in self.special.items()}
        names = sorted(self.special, key=len, reverse=True)
        self.split_special = re.compile(f"({'|'.join(map(re.escape, names))})") if names else None
        self.words = _Words(self)

    def merge_word(self, word: bytes) -> list[int]:
        """Ids of one word."""
        parts = [self.first[b] for b in word]
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        rank = self.ranks.get
        ranks = [rank(a << 32 | b, NO_RANK) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != NO_RANK:
            i = ranks.index(least)
            parts[i] = part = self.made[least]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] << 32 | part, NO_RANK)
            if i < len(ranks):
                ranks[i] = rank(part << 32 | parts[i + 1], NO_RANK)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order (lowest rank, then leftmost) from a heap."""
        end, rank = len(parts), self.ranks.get
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := rank(a << 32 | b)) is not None]
        heapify(heap)
        while heap:
            least, i, a, b = heappop(heap)
            j = after[i] if parts[i] == a else end
            if j >= end or parts[j] != b:
                continue  # one of the two has been merged meanwhile
            parts[i], parts[j] = self.made[least], -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
            for x, y in ((before[i], i), (i, k)):
                if x >= 0 and y < end and (r := rank(parts[x] << 32 | parts[y])) is not None:
                    heappush(heap, (r, x, parts[x], parts[y]))
        return [x for x in parts if x >= 0]

    def encode(self, text: str) -> bytes:
        """Ids of a text, each as a little-endian unsigned 32-bit integer. Strings of special
        tokens in the text become those tokens."""
        split = split_pattern(BEYOND.search(text) is not None)
        sections = self.split_special.split(text) if self.split_special else [text]
        out = []
        for section in sections:
            if section in self.special:
                out.append(np.array([self.special[section]], "<u4").tobytes())
            elif len(section) < LONG_TEXT:
                out.append(b"".join(map(self.words.__getitem__, split.findall(section))))
            else:  # never a list of all words
                out += (self.words[m.group()] for m in split.finditer(section))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of ids as ``encode`` returns them, special tokens included."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class _Words(dict):
    """Ids of words met before. When it is full it starts anew, but keeps what it had at hand
    until the next time, so that common words stay and memory is bounded."""

    def __init__(self, bpe: ByteBpe):
        self.bpe, self.former = bpe, {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.former = dict(self)
            self.clear()
        ids = self.former.get(word) or array("I", self.bpe.merge_word(word.encode())).tobytes()
        if len(word) <= SHORT_WORD:
            self[word] = ids
        return ids


_made: dict[str, ByteBpe] = {}


def _encoder(vocabulary: str) -> ByteBpe:
    """One encoder per Python worker and vocabulary, kept for its later tasks."""
    name = sha256(vocabulary.encode()).hexdigest()
    if name not in _made:
        _made[name] = ByteBpe(vocabulary)
    return _made[name]


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> str:
    """The text of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``. It is read
    once where the job starts and sent to the executors (a file of a few MB)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` (binary, little-endian unsigned 32-bit integers) and ``n_tokens`` of
    every row. Null texts count as empty, which has no tokens; rows stay as they are otherwise."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = _encoder(sent.value)
        ids = [bpe.encode(x.as_py() or "") for x in batch.column(1)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())], [key, "ids", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(T.map_batches(run), f"`{key}` {kind}, ids binary, n_tokens long")


def decode_documents(encoded: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``: the text of its ids. Null ids give null. An input
    column named ``decoded`` is replaced."""
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    kept = encoded.drop("decoded")
    names = [*kept.columns, "decoded"]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = _encoder(sent.value)
        texts = [None if x is None else bpe.decode(x) for x in batch.column(ids).to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names)

    return kept.mapInArrow(T.map_batches(run), StructType(kept.schema.fields + [StructField("decoded", StringType())]))
