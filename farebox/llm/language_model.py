"""A word bigram model in compressed tries, and the probability it gives to texts.

The trie has two levels.  The first holds every word's hash and count; the
second holds, for each word, the words seen after it with a smoothed
probability of two bytes.  Hashes, running counts, pointers from a word to
its followers and the followers themselves are Elias-Fano sequences (Pibiri
and Venturini 2017).  Followers are numbered on from those of the word
before, so that they ascend, and are looked up relative to their context.

Both levels are cut into shards of about equal size.  A shard is built by
one task from the packed counts of all others, lies as a file in the shared
folder and is mapped into memory by the tasks that score texts.  A very
frequent word's followers spread over several shards.

With N training tokens of V kinds, a word w seen c(w) times has the base
probability P(w) = (c(w) + 1) / (N + V + 1).  After a word v it is
(c(v, w) + m P(w)) / (c(v) + m).  A text's end counts as a token, and as the
context of the next text's first word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from farebox.llm.elias_fano import EliasFano
from farebox.llm.shared_files import new_folder, read_arrays, write_arrays
from farebox.llm.text_batches import as_texts, hashes, slices, split_words

#: The hash of a text's end; words have the hashes of their bytes.
END = 0x5DEECE66D1234567
#: Steps per power of ten in which probabilities are stored, up to 10 to the -13.
STEPS = 5000
#: Bytes of text whose words are counted together; the larger, the fewer counts are shuffled.
WORD_BYTES = 32 << 20
#: Bytes of text whose word pairs are looked at together.
PAIR_BYTES = 12 << 20
#: A shard of word pairs stands for at most about so many tokens, which bounds the memory of the task that builds it.
SHARD_TOKENS = 1 << 25
PACKED = "shard int, keys binary, counts binary"


@dataclass(frozen=True)
class Vocabulary:
    """The first level: each shard's file, its first word's number and the tokens counted before it."""

    files: list[str]
    words_before: np.ndarray
    tokens_before: np.ndarray

    @property
    def words(self) -> int:
        return int(self.words_before[-1])

    @property
    def tokens(self) -> int:
        return int(self.tokens_before[-1])


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    followers: list[str]
    weight: float


def _packed(shard: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """A row per shard for ascending keys and shards.

    Keys are stored as differences and byte by byte, so that the zeros of
    small differences lie together and compress well.
    """
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(shard)) + 1, [len(shard)]]) if len(shard) else np.array([0])
    rows = [(int(shard[a]), np.diff(keys[a:b], prepend=np.uint64(0)), counts[a:b].astype("<u4")) for a, b in zip(cuts, cuts[1:])]
    planes = [d.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes() for _, d, _ in rows]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int32()), pa.array(planes, pa.binary()), pa.array([r[2].tobytes() for r in rows], pa.binary())],
        ["shard", "keys", "counts"],
    )


def _merged(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of one shard, ascending, with their counts added up."""
    planes = [np.frombuffer(p, np.uint8).reshape(8, -1) for p in group["keys"].to_pylist()]
    keys = np.concatenate([np.cumsum(np.ascontiguousarray(p.T).view("<u8")[:, 0], dtype=np.uint64) for p in planes])
    counts = np.concatenate([np.frombuffer(c, "<u4") for c in group["counts"].to_pylist()])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all tokens, the first token of each text, and the hash of each code; ends have code 0."""
    words = split_words(as_texts(column))
    codes = np.insert(words.codes.astype(np.int64) + 1, words.starts[1:], 0)
    return codes, words.starts + np.arange(len(words.starts)), np.concatenate([[np.uint64(END)], hashes(words.vocabulary)])


class _Words:
    """The vocabulary, its shards mapped when they are first needed."""

    def __init__(self, vocabulary: Vocabulary):
        self.level, self.open = vocabulary, {}

    def _shard(self, k: int) -> tuple[EliasFano, EliasFano]:
        if k not in self.open:
            arrays = read_arrays(self.level.files[k])
            self.open[k] = EliasFano(arrays, "hashes"), EliasFano(arrays, "upto")
        return self.open[k]

    def numbers(self, of: np.ndarray) -> np.ndarray:
        """Each hash's word number, -1 for unknown words."""
        order = np.argsort(of)
        out, shard = np.full(len(of), -1, np.int64), _shard_of_hash(of[order], len(self.level.files))
        for k in np.unique(shard).tolist():
            if self.level.files[k]:
                own = order[np.searchsorted(shard, k) : np.searchsorted(shard, k, side="right")]
                words = self._shard(k)[0]
                at = words.successor(of[own])
                known = at < words.size
                known[known] = words.at(at[known]) == of[own][known]
                out[own[known]] = at[known] + self.level.words_before[k]
        return out

    def upto(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For ascending word numbers the tokens counted before each word and each word's own count."""
        before, count = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
        shard = np.searchsorted(self.level.words_before, numbers, side="right") - 1
        for k in np.unique(shard).tolist():
            own = slice(np.searchsorted(shard, k), np.searchsorted(shard, k, side="right"))
            at, sums = numbers[own] - self.level.words_before[k], self._shard(k)[1]
            low = sums.at(at).astype(np.int64)
            before[own], count[own] = low + self.level.tokens_before[k], sums.at(at + 1).astype(np.int64) - low
        return before, count


def _shard_of_hash(hashed: np.ndarray, shards: int) -> np.ndarray:
    return ((hashed >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _count_words(docs: DataFrame, folder: str, shards: int) -> Vocabulary:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), WORD_BYTES):
                codes, _, hashed = _tokens(part)
                n = np.bincount(codes, minlength=len(hashed))
                own = np.flatnonzero(n)
                own = own[np.argsort(hashed[own])]
                yield _packed(_shard_of_hash(hashed[own], shards), hashed[own], n[own])

    def build(group: pa.Table) -> pa.Table:
        keys, counts = _merged(group)
        arrays = EliasFano.of(keys, "hashes") | EliasFano.of(np.concatenate([[0], np.cumsum(counts)]), "upto")
        return pa.table({"shard": group["shard"].slice(0, 1), "file": [write_arrays(folder, arrays)], "words": [len(keys)], "tokens": [int(counts.sum())]})

    built = docs.mapInArrow(count, PACKED).groupBy("shard").applyInArrow(build, "shard int, file string, words long, tokens long")
    rows = {r["shard"]: r for r in built.collect()}
    ordered = [rows.get(k) for k in range(shards)]
    words, tokens = (np.cumsum([0] + [r[c] if r else 0 for r in ordered]) for c in ("words", "tokens"))
    return Vocabulary([r["file"] if r else "" for r in ordered], words, tokens)


def _pair_shard(before: np.ndarray, count: np.ndarray, second_before: np.ndarray, tokens: int, shards: int) -> np.ndarray:
    """The shard of pairs: where they would stand among all pairs in order, if words followed each other at random."""
    place = (before + count * (second_before / tokens)) / tokens
    return np.minimum((place * shards).astype(np.int64), shards - 1)


def _distinct_pairs(first: np.ndarray, second: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    keys = first.astype(np.uint64) * np.uint64(words) + second.astype(np.uint64)
    return np.unique(keys, return_counts=True)


def _count_pairs(docs: DataFrame, vocabulary: Vocabulary, folder: str, shards: int, weight: float) -> list[str]:
    size = vocabulary.words

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = _Words(vocabulary)
        for batch in batches:
            for part in slices(batch.column(0), PAIR_BYTES):
                codes, starts, hashed = _tokens(part)
                used = np.flatnonzero(np.bincount(codes, minlength=len(hashed)))
                number = np.zeros(len(hashed), np.int64)
                number[used] = level.numbers(hashed[used])
                own = np.sort(number[used])
                before, n = level.upto(own)
                tokens = number[codes]
                keys, counts = _distinct_pairs(np.concatenate([number[:1], tokens[:-1]]), tokens, size)
                first, second = (np.searchsorted(own, x.astype(np.int64)) for x in np.divmod(keys, np.uint64(size)))
                yield _packed(_pair_shard(before[first], n[first], before[second], vocabulary.tokens, shards), keys, counts)

    def build(group: pa.Table) -> pa.Table:
        level = _Words(vocabulary)
        keys, counts = _merged(group)
        first, second = (x.astype(np.int64) for x in np.divmod(keys, np.uint64(size)))
        contexts, starts = np.unique(first, return_index=True)
        seconds, place = np.unique(second, return_inverse=True)
        total = np.repeat(level.upto(contexts)[1], np.diff(np.append(starts, len(keys))))
        base = (level.upto(seconds)[1] + 1) / (vocabulary.tokens + size + 1)
        probability = (counts + weight * base[place]) / (total + weight)
        last = second[np.append(starts[1:], len(keys)) - 1] + 1
        follower = second + 1 + np.repeat(np.cumsum(last) - last, np.diff(np.append(starts, len(keys))))
        arrays = EliasFano.of(contexts, "contexts") | EliasFano.of(np.append(starts, len(keys)), "pointers") | EliasFano.of(follower, "followers")
        arrays["probabilities"] = np.clip(np.round(-np.log10(probability) * STEPS), 0, 65535).astype(np.uint16)
        return pa.table({"shard": group["shard"].slice(0, 1), "file": [write_arrays(folder, arrays)]})

    counted = docs.mapInArrow(count, PACKED).repartition(2 * shards, "shard")  # few shards share a task
    built = counted.groupBy("shard").applyInArrow(build, "shard int, file string").collect()
    files = {r["shard"]: r["file"] for r in built}
    return [files.get(k, "") for k in range(shards)]


def train_language_model(docs: DataFrame, weight: float = 1000.0) -> LanguageModel:
    """Count all texts of ``docs`` and write the model's shards.

    There are as many as shuffle partitions, and more for the word pairs if
    these would otherwise hold over :data:`SHARD_TOKENS` tokens each.

    ``weight`` is m above.  A NULL or empty text counts as its end alone.
    """
    spark = docs.sparkSession
    folder, shards = new_folder(spark, "language-model"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    vocabulary = _count_words(docs.select("text"), folder, shards)
    if vocabulary.words >> 32:
        raise ValueError("more than 2 ** 32 different words")
    pair_shards = max(shards, -(-vocabulary.tokens // SHARD_TOKENS))
    return LanguageModel(vocabulary, _count_pairs(docs.select("text"), vocabulary, folder, int(pair_shards), weight), weight)


def _stored(files: list[str], opened: dict, shard: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Logarithms of the stored probabilities of ascending pairs, NaN for pairs never seen."""
    out = np.full(len(first), np.nan)
    for k in np.unique(shard).tolist():
        if not files[k]:
            continue
        if k not in opened:
            arrays = read_arrays(files[k])
            opened[k] = *(EliasFano(arrays, n) for n in ("contexts", "pointers", "followers")), arrays["probabilities"]
        contexts, pointers, followers, stored = opened[k]
        own = np.arange(np.searchsorted(shard, k), np.searchsorted(shard, k, side="right"))
        wanted, place = np.unique(first[own], return_inverse=True)
        at = contexts.successor(wanted)
        known = at < contexts.size
        known[known] = contexts.at(at[known]).astype(np.int64) == wanted[known]
        at[~known] = 0
        begin, end = pointers.at(at).astype(np.int64), pointers.at(at + 1).astype(np.int64)
        base = np.where(begin > 0, followers.at(np.maximum(begin - 1, 0)).astype(np.int64), 0)
        own, place = own[known[place]], place[known[place]]
        target = base[place] + second[own] + 1
        found = followers.successor(target)
        seen = found < end[place]
        seen[seen] = followers.at(found[seen]).astype(np.int64) == target[seen]
        out[own[seen]] = stored[found[seen]] / -STEPS
    return out


def text_log_probability(text: Column | str, model: LanguageModel) -> Column:
    """A struct per text: n_tokens and n_known (tokens seen in training), both with the text's end, and base_score
    and score, the base 10 logarithms of its probability under the word counts alone and under the model.

    A NULL or empty text is its end alone.
    """
    level, names = model.vocabulary, ["n_tokens", "n_known", "base_score", "score"]

    def scored(part: pa.Array, words: _Words, opened: dict) -> pa.StructArray:
        codes, starts, hashed = _tokens(part)
        used = np.flatnonzero(np.bincount(codes, minlength=len(hashed)))
        number = np.full(len(hashed), -1, np.int64)
        number[used] = words.numbers(hashed[used])
        known = number >= 0
        before, count = np.zeros(len(hashed), np.int64), np.zeros(len(hashed), np.int64)
        order = np.flatnonzero(known)[np.argsort(number[known])]
        before[order], count[order] = words.upto(number[order])
        base = (count + 1) / (level.tokens + level.words + 1)
        last = np.concatenate([[0], codes[:-1]])
        score = np.log10(base[codes] * (model.weight / (count[last] + model.weight)))
        both = np.flatnonzero(known[last] & known[codes])
        if len(both):
            size = np.uint64(level.words)
            keys, place = np.unique(number[last[both]].astype(np.uint64) * size + number[codes[both]].astype(np.uint64), return_inverse=True)
            example = np.empty(len(keys), np.int64)
            example[place] = both
            a, b = last[example], codes[example]
            shard = _pair_shard(before[a], count[a], before[b], level.tokens, len(model.followers))
            found = _stored(model.followers, opened, shard, number[a], number[b])[place]
            score[both] = np.where(np.isnan(found), score[both], found)
        sums = [np.add.reduceat(x, starts[:-1]) if len(part) else np.zeros(0) for x in ((count[codes] > 0).astype(np.int64), np.log10(base)[codes], score)]
        return pa.StructArray.from_arrays([pa.array(np.diff(starts)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])], names)

    @arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, opened = _Words(level), {}
        for batch in batches:
            parts = [scored(part, words, opened) for part in slices(batch, PAIR_BYTES)]
            yield pa.concat_arrays(parts) if parts else scored(batch, words, opened)

    return score(text)
