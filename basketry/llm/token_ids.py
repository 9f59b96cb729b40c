"""Texts to token ids with the public ``tokenizers`` library.

Invented and inflected words recur, so the ids of every stretch of text between
white space are kept and looked up; only new stretches reach the tokenizer. Arrow
cuts the texts and puts the ids together, so Python sees each stretch once a batch.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm.cluster import keep_between_tasks, ship_package

# Texts are cut before white space, and between a word and the punctuation mark that follows, which no byte-level split joins.
LETTER = "[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]"
BEFORE_SPACE = r"([^ \n\r\t])([ \n\r\t])"
BEFORE_MARK = f"({LETTER})([.,;:!?])"
CUT = "\0"
# Other white space may join its neighbours in one token: such texts go to the tokenizer whole.
RARE_SPACE = r"[\x00\x0b\x0c\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# Many words are encoded as one text, whose ids show where each word begins or ends.
WORD = re.compile(f" ?{LETTER}+")
WORDS_AT_ONCE = 1000
KEPT_STRETCHES = 350_000  # and as many from before
TEXTS_AT_ONCE = 512


class Encoder:
    """Encodes texts to the ids that the tokenizer gives for each whole text."""

    def __init__(self, definition: str, dtype: str):
        self.tokenizer = Tokenizer.from_str(definition)
        # A text that holds the string of a special token is left to the tokenizer whole.
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "(?i)" + "|".join([RARE_SPACE, *special])
        self.dtype = np.dtype(dtype)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.at_end = bool(suffix)
        self.marks = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a word, or else begin one with its space
        self.marks[[k for token, k in vocabulary.items() if (token.endswith(suffix) if suffix else token.startswith("\u0120"))]] = True
        one, other, both = self._ids(["a", "b", " A \n\tB "])
        self.words_only = one + other == both  # neither case nor white space changes the ids

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_words(self, words: list[str]) -> list[str]:
        """Keep the ids of ``words``; returns those whose ids could not be told apart."""
        left, size = [], self.dtype.itemsize
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at:at + WORDS_AT_ONCE]
            ids = np.array(self._ids([(" " if self.words_only else "").join(some)])[0], np.int64)
            cuts = (np.flatnonzero(self.marks[ids]) + self.at_end) * size
            cuts = [0, *cuts.tolist()] if self.at_end else [*cuts.tolist(), len(ids) * size]
            if len(cuts) != len(some) + 1 or cuts[0] != 0 or cuts[-1] != len(ids) * size:
                left += some
                continue
            raw = ids.astype(self.dtype).tobytes()
            self.known.update(zip(some, (raw[a:b] for a, b in zip(cuts, cuts[1:]))))
        return left

    def _learn(self, new: list[str]) -> None:
        words = [s for s in new if WORD.fullmatch(s) and (self.words_only or s[0] == " ")]
        new = list(set(new).difference(words)) + self._learn_words(words)
        self.known.update((s, np.array(ids, self.dtype).tobytes()) for s, ids in zip(new, self._ids(new)))

    def _look_up(self, stretches: list[str]) -> list[bytes]:
        new = [s for s in stretches if s not in self.known]
        if new and len(self.known) + len(new) > KEPT_STRETCHES:  # what is still in use comes back from the older ones
            self.older.clear()
            self.older.update(self.known)
            self.known.clear()
            new = stretches
        again = [s for s in new if s in self.older]
        self.known.update((s, self.older[s]) for s in again)
        if len(again) < len(new):
            self._learn([s for s in new if s not in self.older] if again else new)
        return list(map(self.known.__getitem__, stretches))

    def _stretches(self, texts: pa.Array) -> pa.ListArray:
        if self.words_only:
            return pc.ascii_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(texts), BEFORE_MARK, r"\1 \2"))
        cut = pc.replace_substring_regex(texts, BEFORE_SPACE, rf"\1{CUT}\2")
        return pc.split_pattern(pc.replace_substring_regex(cut, BEFORE_MARK, rf"\1{CUT}\2"), CUT)

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """The ids of each text and ``end_id`` as little-endian numbers; a NULL text counts as empty."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, self.whole)
        stretches = self._stretches(pc.if_else(whole, "", texts))
        words = stretches.flatten().dictionary_encode()
        ids = pa.array(self._look_up(words.dictionary.to_pylist()), pa.binary()).take(words.indices)
        # The ids of a batch lie one after the other, so a text's ids are all that lies between its first and last stretch.
        bounds = np.frombuffer(ids.buffers()[1], np.int32, len(ids) + 1) if len(ids) else np.zeros(1, np.int32)
        starts = np.r_[0, np.cumsum(pc.list_value_length(stretches).to_numpy())]
        found = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(bounds[starts]), ids.buffers()[2]])
        if pc.any(whole).as_py():
            others = [np.array(x, self.dtype).tobytes() for x in self._ids(texts.filter(whole).to_pylist())]
            found = pc.replace_with_mask(found, whole, pa.array(others, pa.binary()))
        return pc.binary_join_element_wise(found, np.array([end_id], self.dtype).tobytes(), b"")


@lru_cache(maxsize=1)
def _encoder(definition: str, dtype: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    return Encoder(definition, dtype)


def encoder(definition: str, dtype: str) -> Encoder:
    """The worker's encoder for this tokenizer."""
    tool = _encoder(definition, dtype)
    keep_between_tasks(tool.known, tool.older)
    return tool


def _encode(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, dtype: str) -> Iterator[pa.RecordBatch]:
    tool = encoder(definition, dtype)
    for whole in batches:
        for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
            batch = whole.slice(at, TEXTS_AT_ONCE)
            ids = tool.encode(batch.column(1), end_id)
            counts = pc.divide(pc.binary_length(ids), tool.dtype.itemsize).cast(pa.int64())
            yield pa.record_batch([batch.column(0), counts, ids], names=["doc_id", "n_tokens", "ids"])


def encode_documents(docs: DataFrame, tokenizer_file: str, *, end_id: int, dtype: str = "<u4",
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, ids)``: each document's ids with ``end_id`` appended.

    ``ids`` holds them as binary numbers of ``dtype``. A NULL text counts as
    empty, so it has the end id alone; NULL and repeated ids keep their rows.
    The tokenizer file is read on Spark's driver and travels with the job.
    """
    ship_package(docs.sparkSession)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(partial(_encode, definition=definition, end_id=end_id, dtype=dtype),
                        "doc_id long, n_tokens long, ids binary"))
