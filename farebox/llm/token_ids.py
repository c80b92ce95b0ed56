"""Token ids of whole Arrow batches by a byte-level BPE tokenizer file.

A word's tokens don't depend on its neighbours, and most words of a corpus
are repeats.  So a batch is cut where the tokenizer would cut in any case,
the tokenizer encodes each distinct piece once, and its ids are copied to
every place where the piece stands.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farebox.llm.text_batches import WHITE_SPACE, as_texts

#: Distinct pieces that are encoded in one string, a line each.
TOGETHER = 32

_SPACE = np.array([b in WHITE_SPACE or 28 <= b <= 31 for b in range(256)])
#: Bytes that are white space or may begin a Unicode white space character.
_MAYBE_SPACE = _SPACE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_LETTER, _SIGN = 1, 2
_KINDS = np.array([0 if b >= 127 or b <= 32 or chr(b).isdigit() else _LETTER if chr(b).isalpha() else _SIGN for b in range(256)], np.uint8)


def _cuts(data: np.ndarray) -> np.ndarray:
    """Marks bytes at which a new piece begins: only places where the usual BPE word pattern always cuts.

    These are a blank before a word, a single line feed between words and
    the word after it, and a change between letters and ASCII signs, except
    after an apostrophe, which may open an English contraction.
    """
    mark = np.zeros(len(data) + 1, bool)
    if len(data) < 3:
        return mark
    blank = np.flatnonzero(data[:-1] == 32)
    mark[blank[~_MAYBE_SPACE[data[blank + 1]]]] = True
    feed = np.flatnonzero(data[1:-1] == 10) + 1
    feed = feed[~_MAYBE_SPACE[data[feed + 1]] & ~_SPACE[data[feed - 1]]]
    mark[feed] = mark[feed + 1] = True
    kind = _KINDS[data]
    latin = np.flatnonzero(data[:-1] == 0xC3)  # À to ÿ, letters but for two signs
    latin = latin[(data[latin + 1] != 0x97) & (data[latin + 1] != 0xB7)]
    kind[latin] = kind[latin + 1] = _LETTER
    before, after = kind[:-1], kind[1:]
    mark[1:-1] |= ((before == _LETTER) & (after == _SIGN)) | ((before == _SIGN) & (after == _LETTER) & (data[:-1] != ord("'")))
    return mark


class BatchTokenizer:
    """Encodes batches with a ``tokenizers`` file whose pre-tokenizer is byte-level with the common word pattern.

    Names of special tokens in a text become these tokens, as the tokenizer
    does by itself, or with ``names_are_text`` ordinary text.
    """

    def __init__(self, path: str, names_are_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        os.environ["RAYON_NUM_THREADS"] = "1"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._names_are_text = names_are_text
        names = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values() if t.content and not (t.special and names_are_text)]
        self._names = "|".join(names)
        self._feed = self._tokenizer.encode("\n", add_special_tokens=False).ids
        if len(self._feed) != 1:
            raise ValueError(f"{path} is no byte-level tokenizer: a line feed is {len(self._feed)} tokens")

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _with_names(self, texts: pa.Array) -> np.ndarray:
        """Which texts hold the name of an added token; they can't be cut."""
        if not self._names:
            return np.zeros(len(texts), bool)
        return pc.match_substring_regex(texts, self._names).fill_null(False).to_numpy(zero_copy_only=False)

    def _encode_distinct(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where those of each piece begin."""
        texts = as_texts(pieces)
        odd = np.concatenate([[0], np.cumsum(_MAYBE_SPACE[texts.data])])[texts.offsets]
        first = texts.data[texts.offsets[:-1]] if len(pieces) else np.zeros(0, np.uint8)
        alone = np.diff(odd) > ((first == 32) & (np.diff(texts.offsets) > 1))
        alone |= self._with_names(pieces)
        words = pieces.filter(pa.array(~alone)).to_pylist()
        groups = ["\n".join(words[i : i + TOGETHER]) + "\n" for i in range(0, len(words), TOGETHER)]
        together = np.concatenate([np.zeros(0, np.uint32), *self._ids(groups)])
        ends = np.flatnonzero(together == self._feed[0])
        if len(ends) != len(words):
            raise ValueError("the tokenizer joins a line feed with the words beside it")
        self._tokenizer.encode_special_tokens = self._names_are_text  # looking for names takes time, and only these hold any
        single = self._ids(pieces.filter(pa.array(alone)).to_pylist())
        self._tokenizer.encode_special_tokens = True
        starts, sizes = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
        starts[~alone] = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else 0
        sizes[~alone] = ends - starts[~alone]
        sizes[alone] = [len(x) for x in single]
        starts[alone] = len(together) + np.cumsum(sizes[alone]) - sizes[alone]
        return np.concatenate([together, *single]), np.stack([starts, sizes])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where those of each text begin; NULL counts as empty."""
        texts = as_texts(column)
        if not len(texts.data):
            return np.zeros(0, np.uint32), np.zeros(len(column) + 1, np.int64)
        mark = _cuts(texts.data)
        for k in np.flatnonzero(self._with_names(column)).tolist():
            mark[texts.offsets[k] : texts.offsets[k + 1]] = False
        mark[texts.offsets] = True
        at = np.flatnonzero(mark)
        pieces = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(texts.data)).dictionary_encode()
        code = pieces.indices.to_numpy(zero_copy_only=False)
        ids, (starts, sizes) = self._encode_distinct(pieces.dictionary)
        size = sizes[code]
        ends = np.concatenate([[0], np.cumsum(size)])
        out = ids[np.repeat(starts[code] - ends[:-1], size) + np.arange(ends[-1])]
        return out, ends[np.searchsorted(at, texts.offsets)]

    def encode_with_end(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """As encode(), with ``end_id`` after each text."""
        ids, starts = self.encode(column)
        return np.insert(ids, starts[1:], np.uint32(end_id)), starts + np.arange(len(starts))
