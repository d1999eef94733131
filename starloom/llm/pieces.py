"""Encoding and decoding text with a merge-type (BPE) SentencePiece vocabulary.

A text is normalised by replacing spaces with U+2581 and putting one in front.
Its characters become symbols; an agenda ordered by vocabulary score then merges
adjacent pairs, best score first and leftmost on ties, until no pair is in the
vocabulary.  Characters without a piece become their UTF-8 bytes.

No piece of such a vocabulary has U+2581 after another character, so no merge
crosses the start of a word.  Each word can be encoded by itself and remembered.
Its ids are checked against the sentencepiece library before they are used.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from starloom.llm.common import read, slices

SPACE = "▁"
UNIT = re.compile(f"{SPACE}+[^{SPACE}]*")


class MergeEncoder:
    """Encodes text with the pieces and scores of one model file.

    Words are remembered in two generations of ``max_words`` each: when the young
    one is full it becomes the old one, and what stays unused is forgotten.
    """

    def __init__(self, model_file: str, max_words: int = 150_000, longest_kept: int = 64):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        usable = [i for i in range(self.library.get_piece_size()) if not (
            self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.ids = {self.library.id_to_piece(i): i for i in usable}
        scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        place = {score: at for at, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {p: place[score] for p, score in scores.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in self.ids) or self.library.unk_id() in self.bytes:
            raise ValueError("the vocabulary has pieces across words or no byte pieces")
        self.max_words, self.longest_kept = max_words, longest_kept
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def merge(self, unit: str) -> list[int]:
        """Ids of one unit, merging the adjacent pair on top of the agenda until none is left.

        An agenda entry holds the rank of the pair's score above the position of its
        left symbol.  An entry whose symbols were merged meanwhile is passed over.
        """
        ranks, symbols, n = self.ranks, list(unit), len(unit)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        agenda = [rank << 32 | i for i in range(n - 1) if (rank := ranks.get(unit[i:i + 2])) is not None]
        heapq.heapify(agenda)
        while agenda:
            entry = heapq.heappop(agenda)
            left = entry & 0xFFFFFFFF
            right = after[left]
            if right < 0 or not symbols[left] or ranks.get(pair := symbols[left] + symbols[right]) != entry >> 32:
                continue
            symbols[left], symbols[right] = pair, ""
            following = after[left] = after[right]
            if following >= 0:
                before[following] = left
                if (rank := ranks.get(pair + symbols[following])) is not None:
                    heapq.heappush(agenda, rank << 32 | left)
            if (previous := before[left]) >= 0 and (rank := ranks.get(symbols[previous] + pair)) is not None:
                heapq.heappush(agenda, rank << 32 | previous)
        return self.ids_of(filter(None, symbols))

    def merge_short(self, unit: str) -> list[int]:
        """What ``merge`` returns, for units so short that searching the agenda beats keeping it in order."""
        ranks, symbols, none = self.ranks, list(unit), len(self.ranks)
        agenda = [ranks.get(unit[i:i + 2], none) for i in range(len(unit) - 1)]
        while agenda and (best := min(agenda)) < none:
            i = agenda.index(best)
            pair = symbols[i] = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = ranks.get(pair + symbols[i + 1], none)
            if i:
                agenda[i - 1] = ranks.get(symbols[i - 1] + pair, none)
        return self.ids_of(symbols)

    def ids_of(self, symbols: Iterable[str]) -> list[int]:
        ids: list[int] = []
        for symbol in symbols:
            found = self.ids.get(symbol)
            ids += (found,) if found is not None else [self.bytes[b] for b in symbol.encode()]
        return ids

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """Encode new words and check them against the library's own result."""
        own = [array("I", self.merge_short(SPACE + w) if len(w) <= self.longest_kept else self.merge(SPACE + w)).tobytes()
               for w in words]
        # no piece holds a line break, so one between two words keeps them apart
        expected = array("I", self.library.encode("\n ".join(words), num_threads=1)).tobytes()
        if words != [""] and array("I", [self.bytes[10]]).tobytes().join(own) != expected:
            raise ValueError("the encoding differs from the sentencepiece library's")
        return dict(zip(words, own))

    def encode(self, text: str) -> array:
        """All ids of ``text`` between the begin and end ids."""
        words = text.split(" ") if text else []
        if "" in words or SPACE in text:  # several spaces in a row belong together, also those written as U+2581
            words = [u[1:] for u in UNIT.findall(SPACE + text.replace(" ", SPACE))]
        here, long = self.young, {}
        missing = set(words).difference(here)
        if missing:
            if len(here) > self.max_words:
                self.old, self.young = here, {}
                here, missing = self.young, set(words)
            again = {w: self.old[w] for w in missing if w in self.old}
            learned = self.learn([w for w in missing if w not in again])
            here |= again
            here |= {w: ids for w, ids in learned.items() if len(w) <= self.longest_kept}
            long = {w: ids for w, ids in learned.items() if len(w) > self.longest_kept}
        out = array("I", [self.library.bos_id()])
        out.frombytes(b"".join([here.get(w) or long[w] for w in words] if long else [here[w] for w in words]))
        out.append(self.library.eos_id())
        return out

    def decode(self, ids: array) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=1)
def encoder(model_file: str) -> MergeEncoder:
    return MergeEncoder(model_file)


def encode_documents(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (array of int) and ``decoded`` (the ids as text again) to ``docs``.

    ``model_file`` is a path that every executor can open.  A null text counts as
    an empty one, whose ids are just the begin and end ids.  Input columns named
    ``ids`` or ``decoded`` are replaced.
    """
    rows = docs.drop("ids", "decoded")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(model_file)
        for batch in batches:
            for part in slices(batch, text):
                ids = [own.encode(t or "") for t in part[text]]
                yield part.assign(ids=[np.frombuffer(x, np.int32) for x in ids], decoded=[own.decode(x) for x in ids])

    schema = StructType([*rows.schema.fields, StructField("ids", ArrayType(IntegerType())),
                         StructField("decoded", StringType())])
    return rows.mapInPandas(encode, schema)


def digests(encoded: DataFrame) -> DataFrame:
    """Per document the number of ids and the SHA-256 of the ids (little-endian, 32 bits each) and of the decoded text."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_tokens": batch["ids"].map(len),
                "ids_sha256": [hashlib.sha256(np.asarray(x, "<u4").tobytes()).hexdigest() for x in batch["ids"]],
                "decoded_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in batch["decoded"]]})

    return encoded.mapInPandas(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def run_encode_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's token count and the digests of its ids and of the text decoded from them."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return digests(encode_documents(read(spark, tables_dir, "documents").select("doc_id", "text"), model_file))
