"""Alignment of the tokens that two tokenizers make of the same texts.

The tokens of either tokenizer tile the bytes of a text, so their ends are two sorted lists.
Merging these gives everything: each distinct end closes one overlap of a token of A with a
token of B, and where both lists have the same end, a group of tokens closes.  The merge is
cut where its diagonals cross the merge path, found by binary search.  So all pieces hold
the same number of ends, whatever the lengths of texts and tokens, and need no other piece.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import cut_lineage, fresh_dir
from .tokens import BYTE_LETTERS

#: Ends that one piece of the merge holds.
PIECE = 1 << 18
#: Bytes of texts, or of their linked pairs, that are read together; a longer text goes alone.
PART_BYTES = 1 << 21
#: Linked pairs of ids that a worker keeps with its words before it starts anew.
CACHED_PAIRS = 3_000_000
#: Commonest pairs of linked ids whose counts go to all workers.
COMMON_PAIRS = 1 << 19
#: A blank between two visible characters, where both tokenizers begin a new token.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
#: How byte-level tokenizers part a text before they look for tokens.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: What SentencePiece writes for a blank.
BLANK_SIGN = "\u2581"
#: Characters from which on a word goes to the slower library, which bears any length.
LONG_WORD = 10_000
SIZES = ["n_a", "n_b", "n_groups", "n_links"]
#: Pairs whose counts a task holds before it passes them on.
HELD_PAIRS = 2_000_000


class Links(NamedTuple):
    """Token numbers of A and B that overlap, and the last tokens of the groups."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray


def crossings(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of ``a`` and of ``b`` are among the first ones of their merge.

    ``diagonals`` has the numbers of merged ends.  Of equal ends, that of ``a`` comes first.
    """
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        taken = np.zeros(len(diagonals), bool)
        taken[open_] = a[middle[open_]] <= b[diagonals[open_] - middle[open_] - 1]
        low, high = np.where(open_ & taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return low, diagonals - low


def merge_piece(a: np.ndarray, b: np.ndarray, i: slice, j: slice) -> Links:
    """Links and groups that close at the ends ``a[i]`` and ``b[j]`` of one piece."""
    ends_a, ends_b = a[i], b[j]
    at = np.searchsorted(ends_a, ends_b)
    inside = at < len(ends_a)
    both = np.zeros(len(ends_b), bool)
    both[inside] = ends_a[at[inside]] == ends_b[inside]
    if len(ends_b) and i.start > 0 and ends_b[0] == a[i.start - 1]:  # the cut parted two equal ends
        both[0], at[0] = True, -1
    common, only_b = np.flatnonzero(both), np.flatnonzero(~both)
    return Links(
        i.start + np.concatenate([np.arange(len(ends_a)), at[only_b]]),
        j.start + np.concatenate([np.searchsorted(ends_b, ends_a), only_b]),
        i.start + at[common],
        j.start + common,
    )


def align(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> Links:
    """All links and groups of two tilings of the same bytes, given by their sorted ends."""
    cuts = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    i, j = crossings(a, b, cuts)
    parts = [merge_piece(a, b, slice(*p), slice(*q)) for p, q in zip(pairwise(i.tolist()), pairwise(j.tolist()))]
    return Links(*map(np.concatenate, zip(*parts))) if parts else Links(*[np.zeros(0, np.int64)] * 4)


class Words:
    """Words that a worker has met, each with its tokens of both sides already aligned.

    Neither tokenizer joins a blank to the visible character before it.  So a text has the
    tokens of its words one after another, and only new words are encoded and merged.
    """

    def __init__(self, definition: str, model: bytes) -> None:
        self._library = Tokenizer.from_str(definition)
        self._library.encode_special_tokens = True
        self._library.no_truncation()
        self._library.no_padding()
        byte_of = {letter: byte for byte, letter in enumerate(BYTE_LETTERS)}
        vocabulary = self._library.get_vocab(with_added_tokens=False)
        ranks = {bytes(byte_of[c] for c in token): number for token, number in vocabulary.items()}
        # The same tokens as from the library, several times faster.
        self._a = tiktoken.Encoding("shared", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._length_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self._length_a[list(ranks.values())] = list(map(len, ranks))
        self.size_b = self._b.get_piece_size()
        self._bytes_b = [self._piece(i) for i in range(self.size_b)]
        self._length_b = np.array(list(map(len, self._bytes_b)))
        # Each id with what follows it: a comma in a group, else the end of its side.
        self._names = np.array([f"{n}{mark}".encode() for mark in ",|;" for n in range(max(len(self._length_a), self.size_b))], object)
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[bytes] = []
        #: Tokens of A and B, groups and links of each word.
        self.sizes = np.zeros((0, 4), np.int64)
        #: Linked pairs of ids, word after word.
        self.pairs = np.zeros(0, np.int64)

    def _piece(self, number: int) -> bytes:
        piece = self._b.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self._b.is_byte(number) else piece.replace(BLANK_SIGN, " ").encode()

    def numbers(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts by number, and where each text starts among them."""
        split = [_split(t) if t else [] for t in texts]
        if len(self.pairs) > CACHED_PAIRS:
            self.forget()
        new = set().union(*split).difference(self.number)
        apart = {w for w in new if len(w) > LONG_WORD or w[-1].isspace() or BLANK_SIGN in w}
        self._learn(list(new - apart))
        for word in apart:
            self._learn([word])
        starts = np.cumsum([0, *map(len, split)])
        return np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64, starts[-1]), starts

    def _learn(self, words: list[str]) -> None:
        if not words:
            return
        text = " ".join(words)
        whole = (" " + text).encode()
        if len(text) > LONG_WORD and len(words) == 1:
            a = np.array(self._library.encode(" " + text, add_special_tokens=False).ids)
        else:
            a = self._a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
        b = self._b.encode(text)
        for word in words:
            self.number[word] = len(self.number)
        same = b"".join(map(self._bytes_b.__getitem__, b)) == whole and self._length_a[a].sum() == len(whole)
        if not same and len(words) > 1:
            raise ValueError("a tokenizer changes plain words; their texts can't be aligned word by word")
        if not same:
            self.groups.append(b"")
            self.sizes = np.append(self.sizes, np.zeros((1, 4), np.int64), axis=0)
            return
        b = np.array(b)
        ends_a, ends_b = np.cumsum(self._length_a[a]), np.cumsum(self._length_b[b])
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        links = align(ends_a, ends_b)
        links = Links(*[side[np.argsort(links.a, kind="stable")] for side in links[:2]], *links[2:])
        starts_a, starts_b = (np.append(0, np.searchsorted(e, ends) + 1) for e in (ends_a, ends_b))
        counts = [starts_a, starts_b, np.searchsorted(links.group_a, starts_a), np.searchsorted(links.a, starts_a)]
        self.sizes = np.append(self.sizes, np.diff(np.stack(counts, 1), axis=0), axis=0)
        self.pairs = np.append(self.pairs, a[links.a] * self.size_b + b[links.b])
        self.groups += self._describe(a, b, starts_a + starts_b, links)

    def _describe(self, a: np.ndarray, b: np.ndarray, edges: np.ndarray, links: Links) -> list[bytes]:
        """``a1,a2|b1;a3|b2,b3`` for every word: the ids of each group, first those of A."""
        sizes_a, sizes_b = np.diff(links.group_a, prepend=-1), np.diff(links.group_b, prepend=-1)
        marks_a, marks_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        marks_a[links.group_a], marks_b[links.group_b] = 1, 2
        width = len(self._names) // 3
        row = np.empty(len(a) + len(b), object)
        row[np.arange(len(a)) + np.repeat(links.group_b + 1 - sizes_b, sizes_a)] = self._names[marks_a * width + a]
        row[np.arange(len(b)) + np.repeat(links.group_a + 1, sizes_b)] = self._names[marks_b * width + b]
        row = row.tolist()
        return [b"".join(row[s:e])[:-1] for s, e in pairwise(edges.tolist())]


def _split(text: str) -> list[str]:
    # Quick where all white space is single blanks, and line ends between visible characters.
    edged, plain = f" {text} ", text.replace("\n", "-")
    if " \n" in edged or "\n " in edged or plain.split() != plain.split(" "):
        return WORD_START.split(text)
    return text.split(" ")


def share_pair(spark: SparkSession, first: str, second: str) -> Broadcast:
    """Send a ``tokenizers`` file and a SentencePiece model to the workers."""
    with open(first, encoding="utf-8") as a, open(second, "rb") as b:
        return spark.sparkContext.broadcast((a.read(), b.read()))


_WORDS: dict[int, Words] = {}


def _words(shared: Broadcast) -> Words:
    """This worker's words, kept from task to task."""
    key = hash(shared.value)
    if key not in _WORDS:
        _WORDS[key] = Words(*shared.value)
    return _WORDS[key]


def _in_parts(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch of documents so that what ``column`` has in each part fits in little memory."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > PART_BYTES:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def _written(docs: DataFrame, shared: Broadcast, describe: Callable, kind: np.dtype) -> DataFrame:
    """Tokens, groups and linked pairs of every text, written once; ``row`` tells rows apart."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(shared)
        for batch in batches:
            for part in _in_parts(batch):
                found, starts = words.numbers(part.column("text").to_pylist())
                sizes = words.sizes[found]
                # A word without tokens is one that SentencePiece doesn't give back; its text counts as empty.
                lost = np.repeat(np.arange(part.num_rows), np.diff(starts))[sizes[:, 0] == 0]
                texts = list(pairwise(starts.tolist()))
                for text in lost.tolist():
                    sizes[slice(*texts[text])], texts[text] = 0, (0, 0)
                sums = np.append(np.zeros((1, 4), np.int64), np.cumsum(sizes, axis=0), axis=0)[starts]
                links = sizes[:, 3]
                first = np.append(0, np.cumsum(words.sizes[:, 3]))[found]
                pairs = words.pairs[np.arange(links.sum()) + np.repeat(first - np.cumsum(links) + links, links)].astype(kind)
                groups, numbers = words.groups, found.tolist()
                described = [describe(b";".join([groups[w] for w in numbers[s:e]])) if s < e else "" for s, e in texts]
                edges = pa.array(sums[:, 3] * pairs.itemsize, pa.int64()).buffers()[1]
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), part.num_rows, [None, edges, pa.py_buffer(pairs)])
                columns = [*map(pa.array, np.diff(sums, axis=0).T), pa.array(described, pa.string()), packed.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", *SIZES, "groups", "pairs"])

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, {', '.join(f'{c} long' for c in SIZES)}, groups string, pairs binary"
    path = fresh_dir(docs.sparkSession, "aligned-tokens")
    aligned = docs.select("doc_id", "text").mapInArrow(read, schema)
    aligned.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _pair_counts(aligned: DataFrame, kind: np.dtype) -> DataFrame:
    """How often each pair of ids is linked in all texts: ``pair`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in chain.from_iterable(_in_parts(b, "pairs") for b in batches):
            found, times = np.unique(np.frombuffer(b"".join(batch.column("pairs").to_pylist()), kind), return_counts=True)
            keys, place = np.unique(np.append(keys, found.astype(np.int64)), return_inverse=True)
            n = np.bincount(place, np.append(n, times), len(keys)).astype(np.int64)
            if len(keys) > HELD_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["pair", "n"])
                keys, n = keys[:0], n[:0]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["pair", "n"])

    return aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align_tokenizers(docs: DataFrame, first: str, second: str, common_pairs: int = COMMON_PAIRS, describe: Callable = bytes.decode) -> DataFrame:
    """Compare how two tokenizers cut the same texts.

    ``first`` is a byte-level file of the ``tokenizers`` library, ``second`` a SentencePiece
    model that puts a blank before a text; A therefore reads each text after a blank.
    Special tokens inside texts are plain text.  Per row of ``docs`` come ``doc_id``, the
    number of tokens ``n_a`` and ``n_b``, of groups ``n_groups`` and of overlapping pairs
    ``n_links``; ``n_best`` of them have the id of A that is linked most often with their id
    of B in all texts, and ``count_sum`` adds up how often their ids are linked in all texts.
    ``groups`` has the ids of each group, or what ``describe`` makes of these bytes.

    A text that is NULL, empty or not given back exactly by both tokenizers has no tokens:
    all its numbers are 0, and ``groups`` is empty.  Repeated rows count each time.

    The counts of the commonest pairs go to all workers; those of the others are joined.
    """
    spark = docs.sparkSession
    shared = share_pair(spark, first, second)
    size_a = Tokenizer.from_str(shared.value[0]).get_vocab_size()
    size_b = sentencepiece.SentencePieceProcessor(model_proto=shared.value[1]).get_piece_size()
    kind = np.min_scalar_type(size_a * size_b)
    aligned = _written(docs, shared, describe, kind)
    counts = cut_lineage(_pair_counts(aligned, kind)).withColumn("b", F.col("pair") % size_b)
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    counts = counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    top = counts.orderBy(F.desc("n"), "pair").limit(common_pairs).toArrow().sort_by("pair")
    common = spark.sparkContext.broadcast(tuple(top[c].to_numpy() for c in ("pair", "n", "best")))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = (np.append(c, 0) for c in common.value)
        for batch in chain.from_iterable(_in_parts(b, "pairs") for b in batches):
            texts = batch.column("pairs").to_pylist()
            pairs = np.frombuffer(b"".join(texts), kind)
            edges = np.cumsum([0, *(len(t) // kind.itemsize for t in texts)])
            wanted, place = np.unique(pairs, return_inverse=True)
            at = np.searchsorted(keys[:-1], wanted)
            known = keys[at] == wanted
            known[at == len(keys) - 1] = False
            total = lambda x: np.diff(np.append(0, np.cumsum((x * known)[place]))[edges])
            rare = ~known[place]
            rare_edges = np.append(0, np.cumsum(rare))[edges].astype(np.int32)
            rest = pa.ListArray.from_arrays(rare_edges, pa.array(pairs[rare].astype(np.int64)))
            columns = [pa.array(total(best[at])), pa.array(total(n[at])), rest]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", "n_best", "count_sum", "rare"])

    found = aligned.select("row", "pairs").mapInArrow(add_up, "row long, n_best long, count_sum long, rare array<long>")
    found = cut_lineage(found)
    rare = found.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times"))
    rest = rare.join(counts, "pair").select("row", F.expr("if(best, times, 0)").alias("n_best"), F.expr("n * times").alias("count_sum"))
    sums = found.drop("rare").unionByName(rest).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(sums, "row").select("doc_id", *SIZES, "n_best", "count_sum", "groups")


def alignment_digest(docs: DataFrame, first: str, second: str) -> DataFrame:
    """``align_tokenizers`` with the SHA-256 of the groups in place of their ids."""
    aligned = align_tokenizers(docs, first, second, describe=lambda groups: hashlib.sha256(groups).hexdigest())
    return aligned.withColumnRenamed("groups", "groups_sha256")
