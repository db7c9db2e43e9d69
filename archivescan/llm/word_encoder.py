"""Token ids of many texts through the ``tokenizers`` library, encoding each distinct word once.

Byte-pair encoders never merge across a space, so the ids of a text are the
ids of its space-led words in order. A task therefore cuts a batch of texts at
those places, encodes only the distinct words it has not met before, and
gathers the ids of all texts with numpy. The result equals encoding every
whole text, special strings included, since no special string holds a space.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
WORDS_KEPT = 900_000
LIST_WORDS = 500


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes, at least one row each."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
    starts = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
    for start, end in zip(starts, np.r_[starts[1:], batch.num_rows]):
        yield batch.slice(int(start), int(end - start))


def _word_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions where a text begins or a space follows a character that is surely not white space."""
    before = np.empty_like(data)
    before[:1], before[1:] = 32, data[:-1]
    lead = np.zeros_like(data)
    lead[2:] = data[:-2]
    solid = ((before > 32) & (before < 127)) | ((before > 127) & (lead >= 0xC3) & (lead < 0xE0))
    cut = ((data == 32) | (data == 10)) & solid
    cut[starts] = True
    return np.flatnonzero(cut)


class WordEncoder:
    """Encodes batches of texts; remembers the ids of up to ``words_kept`` words between batches."""

    def __init__(self, path: str, words_kept: int = WORDS_KEPT):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words_kept = words_kept
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _forget(self, keep: int) -> None:
        """Keep the ids of the first ``keep`` words; common words are met first."""
        self.known = dict(islice(self.known.items(), keep))
        self.ends = self.ends[:keep + 1].copy()
        self.ids = self.ids[:self.ends[-1]].copy()

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words and how many each has; the library takes lists of words far faster than single ones."""
        texts = [word.decode() for word in words]
        lists = [texts[at:at + LIST_WORDS] for at in range(0, len(texts), LIST_WORDS)]
        found = self.tokenizer.encode_batch(lists, is_pretokenized=True, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in found])
        lengths = np.concatenate([np.bincount(np.array(e.word_ids, np.int64), minlength=len(own)) for e, own in zip(found, lists)])
        return ids, lengths

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        fresh = [word for word in words if word not in self.known]
        if len(self.known) + len(fresh) > self.words_kept and self.known:
            self._forget(self.words_kept // 2)
            fresh = [word for word in words if word not in self.known]
        if fresh:
            ids, lengths = self._encode(fresh)
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
            self.known.update(zip(fresh, count(len(self.known))))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word of all texts, and the first word of each text (with an end)."""
        texts = pc.fill_null(texts, "").cast(pa.string())
        offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
        if offsets[-1] == offsets[0]:
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        cuts = _word_starts(data, offsets[:-1][np.diff(offsets) > 0])
        bounds = pa.py_buffer(np.append(cuts, len(data)).astype(np.int32))
        words = pa.Array.from_buffers(pa.binary(), len(cuts), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
        numbers = self._numbers(words.dictionary.to_pylist())[words.indices.to_numpy()]
        return numbers, np.searchsorted(cuts, offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``ids, ends``: the ids of all texts (uint32), and where each text's ids begin, with a last end."""
        numbers, first = self._words(texts)
        lengths = self.ends[numbers + 1] - self.ends[numbers]
        after = np.concatenate([[0], np.cumsum(lengths)])
        where = np.arange(after[-1]) + np.repeat(self.ends[numbers] - after[:-1], lengths)
        return self.ids[where], after[first]

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        numbers, first = self._words(texts)
        after = np.concatenate([[0], np.cumsum(self.ends[numbers + 1] - self.ends[numbers])])
        return np.diff(after[first])


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The Python worker's encoder for a tokenizer file, kept for its later tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def free_encoders() -> None:
    """Free the encoders that earlier tasks left in this Python worker, for a task that needs the memory itself."""
    _encoders.clear()
    pa.default_memory_pool().release_unused()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
