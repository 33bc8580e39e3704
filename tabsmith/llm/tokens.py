"""Token counts of whole texts without moving any words between tasks.

Texts are cut at blanks and line ends, where no token can cross.  A word's tokens are
looked up twice: first in a small table of frequent words that is sent to all workers,
then in the worker's own cache, which encodes what it has not met.  The frequent words
are those that the tokenizer's vocabulary holds as a whole, so the table is as large as
that vocabulary at most, whatever the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words that a worker's cache holds before its oldest half goes.
CACHED_WORDS = 600_000
TAIL = ".,;:!?"
#: Letters whose lower case and composed form depend on no neighbour.
LATIN = frozenset(map(chr, range(0x130)))


def _byte_letters() -> str:
    """The character that stands for each byte in the vocabulary: itself if visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in visible else next(others)) for b in range(256))


BYTE_LETTERS = _byte_letters()


def _as_letters(word: str) -> str:
    return word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send the tokenizer's definition and its table of frequent words to the workers."""
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    tokenizer = Tokenizer.from_str(definition)
    words = [t.removesuffix("</w>") for t in tokenizer.get_vocab() if t.endswith("</w>")]
    words = [w for w in words if w.isascii() and w.isalpha()]
    found = tokenizer.encode_batch(words, add_special_tokens=False)
    return spark.sparkContext.broadcast((definition, {w: tuple(e.ids) for w, e in zip(words, found)}))


class WordTable(dict):
    """What ``make`` gives for the token ids of each word, for the words of a worker.

    Words beyond the shared table are encoded when first asked for.  Half of the cache
    is forgotten when it is full, so memory stays bounded and results never change.
    """

    def __init__(self, definition: str, frequent: dict[str, tuple[int, ...]], make: Callable) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._make, self._frequent, self._older = make, {w: make(i) for w, i in frequent.items()}, {}
        self._tails: dict[str, list[int]] = {}

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids(self, word: str) -> list[int]:
        plain = word.rstrip(TAIL)
        if not (plain.isalpha() and LATIN.issuperset(plain)):
            return self._encode(word)
        # Letters and the marks after them are separate words to the tokenizer.
        tail = word[len(plain) :]
        if tail not in self._tails:
            self._tails[tail] = self._encode(tail)
        return [t.id for t in self._tokenizer.model.tokenize(_as_letters(plain.lower()))] + self._tails[tail]

    def __missing__(self, word: str):
        value = self._frequent.get(word)
        if value is None:
            value = self._older.get(word)
        if value is None:
            value = self._make(self._ids(word))
        if len(self) >= CACHED_WORDS // 2:
            self._older = dict(self)
            self.clear()
        self[word] = value
        return value


_TABLES: dict[tuple[str, Callable], WordTable] = {}


def word_table(shared: Broadcast, make: Callable) -> WordTable:
    """This worker's table, kept from task to task."""
    definition, frequent = shared.value
    key = (definition, make)
    if key not in _TABLES:
        _TABLES[key] = WordTable(definition, frequent, make)
    return _TABLES[key]


def split_words(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


def count_tokens(docs: DataFrame, path: str, limit: int = 2048) -> DataFrame:
    """Tokens of every whole text, as the tokenizers library gives them for the file ``path``.

    No begin, end or other special tokens are added; their strings inside a text are
    handled as the library does by default.  Works for tokenizers that drop white space
    and cut texts there.  Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more tokens than ``limit``).  A NULL text counts as empty.
    """
    shared = share_tokenizer(docs.sparkSession, path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = word_table(shared, len).__getitem__
        for batch in batches:
            counts = [sum(map(lengths, split_words(t))) if t else 0 for t in batch.column("text").to_pylist()]
            columns = [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    slim = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = slim.mapInArrow(read, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
