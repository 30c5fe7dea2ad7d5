"""Byte-pair encoding and decoding of whole documents.

Pairs of neighbouring bytes that occur inside no vocabulary token can never be
merged, so every such pair marks a certain cut.  Each word is split there and
its fragments are encoded on their own; concatenating their ids gives the ids
of the word.  Fragments and words repeat a lot, so their ids are remembered per
task in tables of bounded size.

The vocabulary is a tokenizer file (JSON) of the kind whose words end in a
suffix such as ``</w>`` and whose white space is dropped.
"""

from __future__ import annotations

import heapq
import itertools
import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from evident.llm.batches import cells, gathered

# Characters with the Unicode property White_Space.
WORD = regex.compile(r"\P{White_Space}+")
# Characters at which str.split() splits although they lack that property.
SPLIT_ONLY = regex.compile("[\x1c-\x1f]")

# Vocabularies write bytes as characters: visible Latin-1 ones as themselves, the others from U+0100 on.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARS = {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}
# Words below this character have no combining marks and no letters whose case depends on their neighbours.
PLAIN_BELOW = "\u0250"

# Entries of each of the two tables of remembered ids, and the longest entry.
REMEMBERED = 400_000
REMEMBERED_CHARS = 48

# Fragments beyond this length are merged through a queue, others by scanning.
SCANNED_CHARS = 200
UNMERGEABLE = 1 << 40

TOKENS_SCHEMA = "doc_id long, n_tokens long, token_ids binary, decoded string"


class _Remembered(dict):
    """A table that computes missing entries and starts anew when it is full."""

    def __init__(self, compute):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: str):
        value = self._compute(key)
        if len(key) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class FragmentEncoder:
    """Encodes and decodes text with the vocabulary of a tokenizer file."""

    def __init__(self, spec: str):
        parts = json.loads(spec)
        model = parts["model"]
        self._end = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self._end or parts.get("decoder"):
            raise ValueError("the tokenizer file must hold a BPE model with a word-end suffix and no decoder")
        rules = Tokenizer.from_str(spec)
        self._normalize, self._split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self._pieces = regex.compile(
            next(s["pattern"]["Regex"] for s in parts["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split")
        )
        vocabulary: dict[str, int] = model["vocab"]
        self._ids = {t: i.to_bytes(4, "little") for t, i in vocabulary.items()}
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self._ranks = {tuple(m): rank for rank, m in enumerate(merges)}
        self._inner = {
            token[i : i + 2] for t in self._ids for token in [t.removesuffix(self._end)] for i in range(len(token) - 1)
        }
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self._special = {t: i.to_bytes(4, "little") for t, i in special.items()}
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._tokens = {i: t for t, i in itertools.chain(vocabulary.items(), special.items())}
        self._fragments = _Remembered(self._encode_fragment)
        self._words = _Remembered(self._encode_word)

    def encode(self, text: str) -> bytes:
        """Token ids of ``text``, four bytes each; special tokens written in it count as such."""
        ids: list[bytes] = []
        pieces = self._special_split.split(text) if self._special_split else [text]
        for piece in pieces:
            if piece in self._special:
                ids.append(self._special[piece])
            else:
                words = WORD.findall(piece) if SPLIT_ONLY.search(piece) else piece.split()
                ids.append(b"".join(map(self._words.__getitem__, words)))
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The tokens' texts with a space between each two, as files without a decoder ask for."""
        return " ".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _encode_word(self, word: str) -> bytes:
        ids = b""
        if max(word) < PLAIN_BELOW and word.isprintable():
            pieces = self._pieces.findall(word.lower())
            if not word.isascii():
                pieces = [piece.encode().decode("latin-1").translate(BYTE_CHARS) for piece in pieces]
        else:
            pieces = [piece for piece, _ in self._split(self._normalize(word))]
        for piece in pieces:
            start = 0
            for cut in range(1, len(piece)):
                if piece[cut - 1 : cut + 1] not in self._inner:
                    ids += self._fragments[piece[start:cut]]
                    start = cut
            ids += self._fragments[piece[start:] + self._end]
        return ids

    def _encode_fragment(self, fragment: str) -> bytes:
        """Ids after merging the neighbours of lowest rank, leftmost first, until none can be merged."""
        ended = fragment.endswith(self._end) and len(fragment) > len(self._end)
        symbols = list(fragment.removesuffix(self._end) if ended else fragment)
        if ended:
            symbols[-1] += self._end
        merged = self._merge_scanned(symbols) if len(symbols) <= SCANNED_CHARS else self._merge_queued(symbols)
        return b"".join([self._ids[s] for s in merged if s in self._ids])

    def _merge_scanned(self, symbols: list[str]) -> list[str]:
        rank_of = self._ranks.get
        ranks = [rank_of(pair, UNMERGEABLE) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < UNMERGEABLE:
            i = ranks.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((symbols[i - 1], symbols[i]), UNMERGEABLE)
            if i < len(ranks):
                ranks[i] = rank_of((symbols[i], symbols[i + 1]), UNMERGEABLE)
        return symbols

    def _merge_queued(self, symbols: list[str | None]) -> list[str]:
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        ranks = self._ranks
        queue = [(r, i, i + 1) for i in range(len(symbols) - 1) if (r := ranks.get((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(queue)
        while queue:
            rank, left, right = heapq.heappop(queue)
            if symbols[left] is None or after[left] != right or ranks.get((symbols[left], symbols[right])) != rank:
                continue
            symbols[left] += symbols[right]
            symbols[right] = None
            after[left] = following = after[right]
            if following < len(symbols):
                before[following] = left
            for a, b in ((before[left], left), (left, following)):
                if a >= 0 and b < len(symbols) and (r := ranks.get((symbols[a], symbols[b]))) is not None:
                    heapq.heappush(queue, (r, a, b))
        return [s for s in symbols if s is not None]


def encode_documents(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Token ids of every document and the text that they decode to.

    ``docs`` has doc_id and text; other columns are left out.  Returns one row
    per input row: doc_id, n_tokens, token_ids (unsigned 32-bit integers, little
    endian) and decoded.  A null or blank text has no tokens and decodes to an
    empty text.  Repeated rows each get their own row.
    """
    # The file is read once here: it has a fixed size, and executors need not have it.
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("token_ids", pa.binary()), ("decoded", pa.string())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = FragmentEncoder(spec.value)

        def rows():
            for doc_id, text in cells(batches):
                ids = encoder.encode(text or "")
                yield doc_id, len(ids) // 4, ids, encoder.decode(ids)

        yield from gathered(rows(), schema)

    return docs.select("doc_id", "text").mapInArrow(encode, TOKENS_SCHEMA)


def word_tokenizer_file() -> str:
    """The word-end tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Number and digests of the token ids of the whole table ``documents``, and of the texts they decode to."""
    encoded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file or word_tokenizer_file())
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
