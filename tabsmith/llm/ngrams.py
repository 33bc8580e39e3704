"""Word-pair language model over a whole corpus, applied to every document.

The model is a weighted automaton.  Each word of the training texts is a state; each
word pair seen in training is an arc with its smoothed log-probability; a failure arc
leads from every state to the root, which knows single words only.  Reading a text from
left to right carries the state along and adds up the weights.

No task holds the whole automaton.  Blocks of documents send their pair and word counts
to key buckets, and get back the corpus counts of just the pairs and words they contain.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructType

from .blocks import BLOCK, MAIL, MAIL_ARROW, REPLY, REPLY_ARROW, bucket_count, in_blocks, mix, table

START, END = b" start", b" end"  # no word contains a space
_ONE = np.uint64(1)
_TRAIN = "__train"


def _planes(counts: np.ndarray) -> bytes:
    """Numbers with all their lowest bytes first, so that small ones compress well."""
    return counts.view(np.uint8).reshape(-1, counts.itemsize).T.tobytes()


def _from_planes(data: bytes, dtype: str, start: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=start).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


class Pairs:
    """The words and word pairs of a block of documents, numbered within the block."""

    def __init__(self, texts: list[str | None], train: list[bool]) -> None:
        vocabulary: dict[bytes, int] = defaultdict()
        vocabulary.default_factory = vocabulary.__len__
        start, end = vocabulary[START], vocabulary[END]
        words, sizes = [], []
        for text in texts:
            ids = list(map(vocabulary.__getitem__, (text or "").encode("utf-8").lower().split()))
            ids.append(end)
            words.append(np.array(ids, np.int32))
            sizes.append(len(ids))
        self.sizes = np.array(sizes, np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.words = np.concatenate(words)
        self.before = np.concatenate([[start], self.words[:-1]])
        self.before[self.first] = start
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in vocabulary], np.uint64)
        pairs = mix(hashes[self.before] * np.uint64(0x9E3779B97F4A7C15) + hashes[self.words]) & ~_ONE
        pair_keys, self.pair = np.unique(pairs, return_inverse=True)
        # The lowest bit marks single words; the start is no token and has none.
        word_keys = mix(hashes) | _ONE
        word_keys[start] &= ~_ONE
        keys = np.concatenate([word_keys, pair_keys])
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        learned = np.repeat(np.array(train, bool), self.sizes)
        word_counts = np.bincount(self.words, learned, len(hashes))
        word_counts[start] = sum(train)
        counts = np.concatenate([word_counts, np.bincount(self.pair, learned, len(pair_keys))])
        self.counts = counts[self.order].astype("<u4")

    def place(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Corpus counts, given in key order, by word and by pair."""
        placed = np.empty(len(counts))
        placed[self.order] = counts
        n = len(counts) - (self.pair.max() + 1)
        return placed[:n], placed[n:]


def _send_counts(buckets: int):
    def send(group: pa.Table) -> pa.Table:
        block = group[BLOCK][0].as_py()
        own = Pairs(group["text"].to_pylist(), group[_TRAIN].to_pylist())
        dest = ((own.keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        cuts = [0, *(np.flatnonzero(dest[1:] != dest[:-1]) + 1).tolist(), len(dest)]
        rows = [
            {"dest": int(dest[a]), BLOCK: block, "data": own.keys[a:b].tobytes() + _planes(own.counts[a:b])}
            for a, b in zip(cuts, cuts[1:])
        ]
        return table(rows, MAIL_ARROW)

    return send


def _sum_counts(buckets: int):
    """Add up a bucket's counts and answer every block, in the order in which it asked."""

    def add(group: pa.Table) -> pa.Table:
        blocks, data = group[BLOCK].to_pylist(), group["data"].to_pylist()
        sizes = [len(d) // 12 for d in data]
        keys = np.concatenate([np.frombuffer(d, "<u8", n) for d, n in zip(data, sizes)])
        counts = np.concatenate([_from_planes(d, "<u4", 8 * n) for d, n in zip(data, sizes)])
        found, which = np.unique(keys, return_inverse=True)
        sums = np.bincount(which, counts)
        single = (found & _ONE).astype(bool)
        totals = np.array([sums[single].sum(), (sums[single] > 0).sum()], "<u8").tobytes()
        answers = dict.fromkeys(range(buckets), b"")
        ends = np.cumsum(sizes).tolist()
        for block, n, end in zip(blocks, sizes, ends):
            answers[block] = _planes(sums[which[end - n : end]].astype("<u8"))
        dest = group["dest"][0].as_py()
        return table([{BLOCK: b, "kind": 0, "source": dest, "data": totals + a} for b, a in answers.items()], REPLY_ARROW)

    return add


def score_documents(docs: DataFrame, train: Column, pair_weight: float = 0.3) -> DataFrame:
    """Score whole texts by a model learned from the rows where ``train`` is true.

    Tokens are the lower-cased (A-Z) words between ASCII white space, then one end of
    text.  A pair's probability is ``pair_weight`` times its share among the pairs that
    begin with the same word, and for the rest the smoothed share of its second word;
    after a word that training never saw, the second word counts alone.

    Returns ``doc_id`` with ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by single words, add-0.1
    smoothed) and ``score`` (log10 probability by the automaton).  A NULL text counts as
    empty and has its end only; rows where ``train`` is NULL are not learned from.
    Without any training text every probability comes from the smoothing alone.
    """
    buckets = bucket_count(docs)
    slim = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias(_TRAIN))
    blocks = in_blocks(slim, "doc_id", buckets).groupBy(BLOCK)
    counts = blocks.applyInArrow(_send_counts(buckets), MAIL).groupBy("dest").applyInArrow(_sum_counts(buckets), REPLY)

    def read(group: pa.Table, replies: pa.Table) -> pa.Table:
        if group.num_rows == 0:
            return out_schema.empty_table()
        own = Pairs(group["text"].to_pylist(), group[_TRAIN].to_pylist())
        answers = [d for _, d in sorted(zip(replies["source"].to_pylist(), replies["data"].to_pylist()))]
        total, kinds = np.sum([np.frombuffer(d, "<u8", 2) for d in answers], axis=0).astype(float)
        word_counts, pair_counts = own.place(np.concatenate([_from_planes(d, "<u8", 16) for d in answers]))
        # Weights of the automaton: from the root, along known pairs, and to the root.
        root = (word_counts + 0.1) / (total + 0.1 * (kinds + 1))
        back = np.where(word_counts > 0, 1 - pair_weight, 1.0)
        state, word = own.before, own.words
        known = pair_counts[own.pair] > 0
        share = np.zeros(len(word))
        share[known] = pair_weight * pair_counts[own.pair[known]] / word_counts[state[known]]
        steps = np.log10(share + back[state] * root[word])
        columns = {
            "doc_id": group["doc_id"],
            "n_tokens": own.sizes,
            "n_known": np.add.reduceat((word_counts[word] > 0).astype(np.int64), own.first),
            "train_tokens": np.full(len(own.sizes), int(total)),
            "base_score": np.add.reduceat(np.log10(root)[word], own.first),
            "score": np.add.reduceat(steps, own.first),
        }
        return pa.table(columns).cast(out_schema)

    fields = StructType([slim.schema["doc_id"]])
    for name in ("n_tokens", "n_known", "train_tokens"):
        fields = fields.add(name, LongType())
    fields = fields.add("base_score", DoubleType()).add("score", DoubleType())
    out_schema = to_arrow_schema(fields)
    return blocks.cogroup(counts.groupBy(BLOCK)).applyInArrow(read, fields)


def held_out_scores(docs: DataFrame) -> DataFrame:
    """Learn from nine tenths of the documents, chosen by a hash of the id, and score all of them.

    A row without an id is held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(True))
    return score_documents(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
