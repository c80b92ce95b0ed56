"""Stretches of words that repeat with a period, and texts without the repeats.

A run is a longest possible stretch in which words one period apart are
equal.  If it holds two periods or more, it covers a multiple of the period
together with the word one period later (the harmonic grid), so a text of n
words has about n log n candidates.  How far a candidate extends to both
sides is read off a run-length grammar of the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from farebox.llm.recompression import Grammar
from farebox.llm.text_batches import AS_IS, as_texts, slices, split_words

RUNS = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, text: string>"


def _named_grams(words: np.ndarray, size: int) -> np.ndarray:
    """Equal numbers for equal sequences of ``size`` words; one for each word that begins such a sequence."""
    grams = words
    for k in range(1, size):
        grams = pa.array(grams[:-1].astype(np.int64) << 32 | words[k:]).dictionary_encode().indices.to_numpy()
    return grams


def _candidates(words: np.ndarray, owner: np.ndarray, longest: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions on the grid of each period, and the periods, where a run may be.

    In a run of ``least`` words, at least half as many in a row equal the
    word one period later.  So from the grid's position on, or up to it,
    there are a quarter as many, and those are compared first.
    """
    size = (-(-least // 2) + 1) // 2
    grams = _named_grams(words, size)
    at, periods = [], []
    for period in range(1, longest // 2 + 1):
        for back in {0, size - 1}:
            on_grid = grams[(-back) % period :: period]
            found = np.flatnonzero(on_grid[1:] == on_grid[:-1])
            if len(found):
                at.append(found * period + (-back) % period + back)
                periods.append(np.full(len(found), period))
    if not at:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, periods = np.concatenate(at), np.concatenate(periods)
    inside = at + periods < len(words)
    at, periods = at[inside], periods[inside]
    same = owner[at] == owner[at + periods]
    return at[same], periods[same]


def find_runs(words: np.ndarray, starts: np.ndarray, least: int) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in this order.

    ``words``: a number for each word, text after text; ``starts``: the first
    word of each text, and the number of words at the end.
    """
    none = np.zeros((0, 4), np.int64)
    if len(words) < least:
        return none
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at, periods = _candidates(words, owner, int(sizes.max()), least)
    if not len(at):
        return none
    # The grammar holds the texts that have candidates, with a mark before, between and after them.
    chosen = np.zeros(len(sizes), bool)
    chosen[owner[at]] = True
    kept = chosen[owner]
    shift = np.cumsum(chosen)[owner] + np.cumsum(kept) - 1 - np.arange(len(words))
    ends = np.ones(np.count_nonzero(kept) + np.count_nonzero(chosen) + 1, bool)
    ends[np.flatnonzero(kept) + shift[kept]] = False
    sequence = np.zeros(len(ends), np.int64)
    sequence[~ends] = words[kept]
    grammar = Grammar(sequence, ends)
    left = at + shift[at]
    right = left + periods
    after = grammar.common_extension(left, right)
    before = grammar.mirrored().common_extension(len(ends) - right, len(ends) - left)
    start, length = at - before, before + after + periods
    found = (length >= least) & (length >= 2 * periods)
    start, length, periods = start[found], length[found], periods[found]
    order = np.lexsort((periods, length, start))
    start, length, periods = start[order], length[order], periods[order]
    # A multiple of the smallest period gives the same stretch again.
    first = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[: len(start)]
    text = owner[start[first]]
    runs = np.stack([text, start[first] - starts[text], length[first], periods[first]], axis=1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _kept_words(runs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Marks words that no run holds after its first period."""
    change = np.zeros(starts[-1] + 1, np.int64)
    begin = starts[runs[:, 0]] + runs[:, 1]
    np.add.at(change, begin + runs[:, 3], 1)
    np.add.at(change, begin + runs[:, 2], -1)
    return np.cumsum(change[:-1]) == 0


def _joined(data: np.ndarray, offsets: np.ndarray, kept: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The kept words of each text with one blank between them."""
    if not len(data):
        return pa.array([""] * (len(offsets) - 1), pa.string())
    blank = data == 32
    inner = np.ones(len(data) + 1, bool)
    inner[offsets] = False
    word_begins = np.flatnonzero(~blank & np.append(True, blank[:-1] | ~inner[1:-1]))
    word_ends = np.flatnonzero(~blank & np.append(blank[1:] | ~inner[1:-1], True)) + 1
    # A blank follows each word but the last one kept of a text.
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[kept]
    begins, ends = word_begins[kept], word_ends[kept] + np.append(text[1:] == text[:-1], False)[: len(text)]
    change = np.zeros(len(data) + 1, np.int8)
    np.add.at(change, begins, 1)
    np.add.at(change, ends, -1)
    stays = np.cumsum(change[:-1], dtype=np.int8) > 0
    cuts = np.append(0, np.cumsum(stays))[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(cuts), pa.py_buffer(data[stays])).cast(pa.string())


def periodic_runs(text: Column | str, least: int = 12) -> Column:
    """A struct of a text's ``runs`` and of the ``text`` without their repeats.

    Words are what ASCII white space separates.  ``runs`` holds the start (a
    word's number from 0), length and smallest period of every run of
    ``least`` words and two periods, by start and period.  A
    word stays in the text unless a run holds it after the run's first period;
    what stays is joined by single blanks.  NULL and empty texts have no runs
    and the text ''.
    """

    @arrow_udf(RUNS)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found, texts = [np.zeros((0, 4), np.int64)], [pa.array([], pa.string())]
            done = 0
            for part in slices(batch):
                raw = as_texts(part)
                words = split_words(raw, AS_IS)
                runs = find_runs(words.codes, words.starts, least)
                texts.append(_joined(AS_IS[raw.data], raw.offsets, _kept_words(runs, words.starts), words.starts))
                found.append(runs + [done, 0, 0, 0])
                done += len(part)
            runs = np.concatenate(found)
            fields = pa.StructArray.from_arrays([pa.array(runs[:, i].copy()) for i in (1, 2, 3)], ["start", "length", "period"])
            cuts = pa.array(np.searchsorted(runs[:, 0], np.arange(len(batch) + 1)), pa.int32())
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(cuts, fields), pa.concat_arrays(texts)], ["runs", "text"])

    return search(text)
