"""Byte-pair encoding and decoding with a public vocabulary of word-end tokens.

A word is held as a contiguous array of part boundaries with the merge rank of each pair of
neighbours. The smallest rank is found by a scan, the boundary inside that pair is deleted and
the ranks on both sides are looked up again. Words are short, so a scan is cheaper than a
heap; equal words of a task are encoded once. The rare run of letters longer than
``SHORT_WORD`` bytes merges in the same order from a heap, as scans would take quadratic time.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.tables import map_texts
from stridekit.sources.tables import read_table

CACHED_WORDS = 300_000
SHORT_WORD = 400
_NO_RANK = 1 << 60


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(shifted)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a tokenizer description with lower-cased, word-end tokens."""

    def __init__(self, description: str):
        spec = json.loads(description)
        model = spec["model"]
        self.vocabulary = model["vocab"]
        self.end = model["end_of_word_suffix"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in {**self.vocabulary, **self.special}.items()}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = _byte_letters()
        self.description = description
        self.assigned: set[str] = set()
        self.other_tables = None
        self.cache: dict[str, tuple[bytes, str]] = {}

    def encode_word(self, word: str) -> list[int]:
        symbols = [self.letters[b] for b in word.encode()]
        symbols[-1] += self.end
        parts = self._merge_short(symbols) if len(symbols) <= SHORT_WORD else self._merge_long(symbols)
        return [self.vocabulary[p] for p in parts if p in self.vocabulary]

    def _merge_short(self, symbols: list[str]) -> list[str]:
        bounds = list(range(len(symbols) + 1))
        ranks = [self.ranks.get(pair, _NO_RANK) for pair in zip(symbols, symbols[1:])]

        def rank_at(i: int) -> int:
            left = "".join(symbols[bounds[i] : bounds[i + 1]])
            right = "".join(symbols[bounds[i + 1] : bounds[i + 2]])
            return self.ranks.get((left, right), _NO_RANK)

        while ranks:
            least = min(ranks)
            if least == _NO_RANK:
                break
            i = ranks.index(least)
            del bounds[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank_at(i)
            if i:
                ranks[i - 1] = rank_at(i - 1)
        return ["".join(symbols[a:b]) for a, b in zip(bounds, bounds[1:])]

    def _merge_long(self, symbols: list[str]) -> list[str]:
        """The same merges with a heap of ranked pairs; a part is known by its first place."""
        parts: list[str | None] = list(symbols)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, str, str]] = []

        def push(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                pair = (parts[i], parts[after[i]])
                if pair in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], i, *pair))

        for i in range(len(parts)):
            push(i)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j == len(parts) or parts[j] != right:
                continue  # one of the two has been merged since
            parts[i], parts[j] = left + right, None
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            push(before[i])
            push(i)
        return [p for p in parts if p is not None]

    def _remember(self, word: str) -> tuple[bytes, str]:
        if len(self.cache) >= CACHED_WORDS:
            self.cache.clear()
        ids = self.encode_word(word)
        found = self.cache[word] = (np.array(ids, dtype="<u4").tobytes(), self.decode(ids))
        return found

    def split(self, text: str) -> list[str]:
        """Lower-cased words, digits and runs of marks; white space is dropped."""
        if not text.isascii():
            if self._has_newer_characters(text):
                return self._split_by_other_tables(text)
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.pieces.findall(text.lower())

    def _has_newer_characters(self, text: str) -> bool:
        """Whether some character is newer than Python's Unicode tables. Letters and cases of such
        characters depend on the version that the vocabulary's own library was built with."""
        unseen = set(text) - self.assigned
        newer = {c for c in unseen if unicodedata.category(c) == "Cn"}
        self.assigned |= unseen - newer
        return bool(newer)

    def _split_by_other_tables(self, text: str) -> list[str]:
        from tokenizers import Regex, Tokenizer
        from tokenizers.pre_tokenizers import Split

        if self.other_tables is None:
            self.other_tables = Tokenizer.from_str(self.description).normalizer, Split(Regex(self.pieces.pattern), "removed", invert=True)
        normalizer, pieces = self.other_tables
        return [piece for piece, _ in pieces.pre_tokenize_str(normalizer.normalize_str(text))]

    def encode(self, text: str) -> tuple[bytes, str]:
        """Token ids as little-endian unsigned 32-bit integers, and the decoded text."""
        ids, decoded = [], []
        parts = self.specials.split(text) if self.specials and "<|" in text else [text]
        cache = self.cache
        for part in parts:
            if part in self.special:
                ids.append(np.array([self.special[part]], dtype="<u4").tobytes())
                decoded.append(part)
                continue
            for word in self.split(part):
                known = cache.get(word) or self._remember(word)
                ids.append(known[0])
                decoded.append(known[1])
        return b"".join(ids), " ".join(x for x in decoded if x) if "" in decoded else " ".join(decoded)

    def decode(self, ids) -> str:
        """Token strings joined by spaces, as the vocabulary's own decoder gives them."""
        return " ".join(self.names[int(i)] for i in ids if int(i) in self.names)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` for every row of ``docs`` (``doc_id, text``).

    ``ids`` holds little-endian unsigned 32-bit integers and ``decoded`` the text they decode
    to. Null and empty texts give no tokens; repeated rows are answered each; other columns
    are ignored. ``tokenizer_file`` is read on the driver and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        description = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        codec = WordBpe(description.value)

        def step(rows, texts):
            found = [
                codec.encode(bytes(texts.data[a:b]).decode("utf-8", "replace"))
                for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())
            ]
            counts = np.array([len(ids) // 4 for ids, _ in found], dtype=np.int64)
            return [rows.column(0), counts, pa.array([x[0] for x in found], pa.binary()), pa.array([x[1] for x in found], pa.string())]

        return step

    kind = dict(docs.dtypes)["doc_id"]
    return map_texts(docs.select("doc_id", "text"), "text", f"doc_id {kind}, n_tokens long, ids binary, decoded string", start)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
