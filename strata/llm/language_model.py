"""Bigram language-model scores from a log-frequency Bloom filter.

The filter holds words and word pairs with their counts, quantised to a
logarithmic scale: an n-gram of level q is entered q times, once per level, and
a lookup probes level after level until one is missing.  Counts cover every
training text.  A pair's probability is its count smoothed towards the word's own
frequency.

The filter has a fixed number of bits for each training token, so it grows with
the corpus, and is cut into slices of equal size by n-gram.  Texts are read in
blocks.  A block sends each of its different n-grams once, with its training count,
to the task of that slice, which fills the slice from the added-up counts, probes
it for every block, and sends the levels back.  No worker holds more than one slice
at a time, and none gets the whole filter.

The same tasks add up the exact counts of words for the add-one unigram score that
stands next to the model's.

Edge cases: a NULL or empty text is the end token alone.  Without training
texts every count is zero and every token has probability one.  A row of which it
is unknown whether it trains doesn't.  Repeated rows are scored, and counted, each
on their own.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import stage
from strata.llm.textbytes import BY_SPACE, batches, scramble, tokens

END = np.uint64(0xD6E8FEB86659FD93)
SLICE_BITS = 22
BITS_PER_TOKEN, PROBES = 10, 5
BLOCK_BYTES = 1 << 22
# Counts grow by this factor from one level to the next.
STEP = 1.5
LEVELS = 64
PRIOR = 30.0


def _token_stream(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, document) with one end token after each document's words."""
    hashes, _, doc = tokens([t.lower() for t in texts], BY_SPACE)
    ends = np.searchsorted(doc, np.arange(len(texts)), side="right")
    return np.insert(hashes, ends, END), np.insert(doc, ends, np.arange(len(texts)))


def _pairs(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Each token with the one before it; the first follows an end token."""
    before = np.concatenate([[END], hashes[:-1]])
    before[1:][doc[1:] != doc[:-1]] = END
    return scramble(before * np.uint64(3) + hashes)


def read_blocks(docs: DataFrame) -> DataFrame:
    """Texts in blocks of neighbouring rows: block, ids, trains, sizes, trained, the
    hashes of the block's different ``words``, and ``said``, the place there of each token."""
    def read(frames):
        for frame in frames:
            for first, some in batches(frame["text"], BLOCK_BYTES):
                hashes, doc = _token_stream(some)
                own, sizes = frame.iloc[first:first + len(some)], np.bincount(doc, minlength=len(some))
                words, said = np.unique(hashes, return_inverse=True)
                yield pd.DataFrame({"ids": [own["id"].tolist()], "trains": [own["trains"].tolist()], "sizes": [sizes.tolist()],
                                    "words": [words.tobytes()], "said": [zlib.compress(said.astype(np.uint32).tobytes(), 1)],
                                    "trained": [int(sizes[own["trains"].to_numpy(dtype=bool)].sum())]})

    return docs.select("id", "trains", "text").mapInPandas(
        read, "ids array<string>, trains array<boolean>, sizes array<long>, words binary, said binary, trained long").withColumn(
        "block", F.monotonically_increasing_id())


def _block(words: bytes, said: bytes, sizes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's different words, the place there of each token, and each token's document."""
    doc = np.repeat(np.arange(len(sizes)), np.asarray(sizes, dtype=np.int64))
    return np.frombuffer(words, dtype=np.uint64), np.frombuffer(zlib.decompress(said), dtype=np.uint32), doc


def _slice_of(hashes: np.ndarray, slices: int) -> np.ndarray:
    """The slice of each n-gram; slices are consecutive ranges of hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)


def _positions(hashes: np.ndarray, level: int, size: int):
    """Bit positions of a level of n-grams inside their slice, from the half of the hash that doesn't name the slice."""
    mixed = scramble((hashes & np.uint64(0xFFFFFFFF)) + np.uint64(level * int(END) % 2**64))
    stride = (mixed >> np.uint64(32)) | np.uint64(1)
    for probe in range(PROBES):
        yield ((mixed + np.uint64(probe) * stride) & np.uint64(size - 1)).astype(np.int64)


def enter(bits: np.ndarray, hashes: np.ndarray, counts: np.ndarray) -> None:
    """Enter n-grams with their counts into a slice."""
    hashes, counts = hashes[counts > 0], counts[counts > 0]
    levels = 1 + np.floor(np.log(counts) / math.log(STEP) + 1e-9).astype(np.int64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        hashes, levels = hashes[levels >= level], levels[levels >= level]
        for at in _positions(hashes, level, len(bits)):
            bits[at] = True


def look_up(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The highest level that was entered of each n-gram of a slice."""
    level, at = np.zeros(len(hashes), dtype=np.uint8), np.arange(len(hashes))
    for q in range(1, LEVELS):
        present = np.ones(len(at), dtype=bool)
        for where in _positions(hashes[at], q, len(bits)):
            present &= bits[where]
        at = at[present]
        if not len(at):
            break
        level[at] = q
    return level


def middle(level: np.ndarray) -> np.ndarray:
    """The count that a level stands for: the middle of those that reach it."""
    level = level.astype(np.int64)
    low = np.ceil(STEP ** np.maximum(0, level - 1) - 1e-9)
    high = np.maximum(low, np.ceil(STEP ** level - 1e-9) - 1)
    return np.where(level > 0, np.sqrt(low * high), 0.0)


def send_ngrams(blocks: DataFrame, slices: int) -> DataFrame:
    """(slice, block, words, word_counts, pairs, pair_counts): a block's different n-grams and how often they occur in training texts."""
    def send(frames):
        for frame in frames:
            for block, own, said, sizes, trains in zip(*(frame[c] for c in ("block", "words", "said", "sizes", "trains"))):
                words, said, doc = _block(own, said, sizes)
                learned = np.asarray(trains, dtype=bool)[doc]
                pairs, at = np.unique(_pairs(words[said], doc), return_inverse=True)
                counted = {"words": words, "word_counts": np.bincount(said[learned], minlength=len(words)).astype(np.uint32),
                           "pairs": pairs.astype(np.uint32), "pair_counts": np.bincount(at[learned], minlength=len(pairs)).astype(np.uint32)}
                ranges = {"word": _slice_of(words, slices), "pair": _slice_of(pairs, slices)}
                used = np.unique(np.concatenate(list(ranges.values())))
                rows = {"slice": used, "block": block}
                for name, values in counted.items():
                    inner = ranges[name[:4]]
                    starts, ends = np.searchsorted(inner, used), np.searchsorted(inner, used, side="right")
                    rows[name] = [values[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pd.DataFrame(rows)

    return blocks.select("block", "words", "said", "sizes", "trains").mapInPandas(
        send, "slice long, block long, words binary, word_counts binary, pairs binary, pair_counts binary")


def answer_blocks(sent: DataFrame) -> DataFrame:
    """(block, slice, known, counts, levels, pair_levels): exact counts of a block's words, and
    what the filter says of its words and pairs.  ``known`` adds up to the number of different training words."""
    kinds = (("words", np.uint64), ("pairs", np.uint32))

    def answered(own, parts):
        bits = np.zeros(1 << SLICE_BITS, dtype=bool)
        column = lambda name, kind: np.concatenate([np.frombuffer(part[name], dtype=kind) for part in parts])
        found = {}
        for name, kind in kinds:
            grams, at = np.unique(column(name, kind), return_inverse=True)
            total = np.bincount(at, column(f"{name[:4]}_counts", np.uint32), len(grams)).astype(np.int64)
            enter(bits, grams.astype(np.uint64), total)
            found[name] = grams, at, total
        levels = {name: look_up(bits, grams.astype(np.uint64))[at] for name, (grams, at, _) in found.items()}
        counts = found["words"][2][found["words"][1]]
        ends = {name: np.cumsum(np.concatenate([part[f"{name[:4]}_sizes"] for part in parts])) // np.dtype(kind).itemsize for name, kind in kinds}
        cut = lambda values, name: [v.tobytes() for v in np.split(values, ends[name][:-1])]
        block = np.concatenate([part["block"] for part in parts])
        # The slice's different training words are told once.
        known = np.where(np.arange(len(block)) == 0, (found["words"][2] > 0).sum(), 0)
        return pd.DataFrame({"block": block, "slice": own, "known": known, "counts": cut(counts, "words"),
                             "levels": cut(levels["words"], "words"), "pair_levels": cut(levels["pairs"], "pairs")})

    def answer(frames):
        # What is held of a slice is packed, so that its rows may be many.
        current, held = None, []
        for frame in frames:
            for own, part in frame.groupby("slice", sort=False):
                if own != current and held:
                    yield answered(current, held)
                    held = []
                current = own
                packed = {name: b"".join(part[name]) for name in ("words", "word_counts", "pairs", "pair_counts")}
                held.append(packed | {"block": part["block"].to_numpy(), "word_sizes": part["words"].map(len).to_numpy(),
                                      "pair_sizes": part["pairs"].map(len).to_numpy()})
        if held:
            yield answered(current, held)

    return sent.repartition("slice").sortWithinPartitions("slice").mapInPandas(
        answer, "block long, slice long, known long, counts binary, levels binary, pair_levels binary")


def score_documents(docs: DataFrame, trains: Column, id_col: str = "doc_id") -> DataFrame:
    """One row per document: id, trains, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the rows where ``trains`` holds.
    """
    kind = docs.schema[id_col].dataType
    docs = docs.select(F.col(id_col).cast("string").alias("id"), "text", F.coalesce(trains, F.lit(False)).alias("trains"))
    blocks = stage(read_blocks(docs), "text-blocks")
    total = blocks.agg(F.coalesce(F.sum("trained"), F.lit(0))).first()[0]
    slices = math.ceil(max(1, total) * BITS_PER_TOKEN / (1 << SLICE_BITS))
    answers = stage(answer_blocks(send_ngrams(blocks, slices)), "ngram-levels")
    distinct = answers.agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]
    space = total + distinct + 1

    def score(frames):
        for frame in frames:
            for ids, trained, sizes, own, said, answers in zip(*(frame[c] for c in ("ids", "trains", "sizes", "words", "said", "answers"))):
                words, said, doc = _block(own, said, sizes)
                joined = lambda name, kind: np.frombuffer(b"".join(answer[name] for answer in answers), dtype=kind)
                n, exact = len(sizes), joined("counts", np.int64)[said]
                frequency = middle(joined("levels", np.uint8))[said]
                _, at = np.unique(_pairs(words[said], doc), return_inverse=True)
                both = middle(joined("pair_levels", np.uint8))[at]
                # Every document ends with an end token, which is also what the next one's first word follows.
                context = np.roll(frequency, 1)
                both = np.minimum(both, np.minimum(frequency, context))
                smoothed = (both + PRIOR * (frequency + 1) / space) / (context + PRIOR)
                yield pd.DataFrame({
                    "id": ids, "trains": trained, "n_tokens": np.asarray(sizes), "n_known": np.bincount(doc[exact > 0], minlength=n),
                    "train_tokens": total, "base_score": np.bincount(doc, np.log10((exact + 1.0) / space), n),
                    "score": np.bincount(doc, np.log10(np.minimum(smoothed, 1.0)), n)})

    answer = F.struct("slice", "counts", "levels", "pair_levels")
    by_block = answers.groupBy("block").agg(F.sort_array(F.collect_list(answer)).alias("answers"))
    return blocks.join(by_block, "block").mapInPandas(
        score, "id string, trains boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double").select(
        F.col("id").cast(kind).alias(id_col), "trains", "n_tokens", "n_known", "train_tokens", "base_score", "score")
