"""Token ids of a corpus in compact binary files, in the order of document ids.

A file is a row of blocks, each of which can be read alone: little-endian numbers of documents, ids,
words of vocabulary and data bytes; document ids and token counts; the block's token ids by falling
frequency; a control byte for every four tokens, with the length in bytes of each less one; and the
data, every token as its place in that frequency order without leading zero bytes.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kilim.llm.arrow_text import text_slices, utf8

BLOCK_TOKENS = 1 << 20
FILE_BYTES = 128 << 20
#: Text encoded together; each word is looked up once in it.
SLICE_BYTES = 2 << 20
#: Words of at most so many characters are remembered, and so many of them in each worker.
SHORT, REMEMBERED = 40, 300_000
#: Words that the library encodes in one call, which takes hundreds of bytes for each of their tokens.
ASKED = 4096
NO_ID = -(2**63)

#: For each control byte, which of the four bytes of its four numbers are stored.
STORED = np.arange(4) <= (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None]
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Token ids of whole texts by the tokenizers library, which is asked once for each word.

    Byte-level tokenizers split a text before a space that follows or precedes a character other
    than white space, so words between single spaces can be encoded alone. Texts with longer runs
    of white space or with special tokens, and all texts of other tokenizers, are encoded whole.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            made = json.load(file)
        split = made["pre_tokenizer"] or {}
        by_words = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not made["normalizer"]
        self.special = [t["content"] for t in made["added_tokens"]]
        self.inner_space = re.compile(r" (?=\s|\Z)(?<=\s )" if by_words else "")
        self.library = Tokenizer.from_file(path)
        words = self.library.get_vocab(with_added_tokens=True)
        self.type = np.dtype(np.uint16 if max(words.values()) < 1 << 16 else np.uint32)
        self.after_space = np.zeros(max(words.values()) + 1, bool)
        self.after_space[[i for word, i in words.items() if word.startswith("Ġ")]] = True
        # words stand for themselves after a space; a text's first word ends with a space here
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.type)

    def learn(self, words: set[str]) -> dict[str, bytes]:
        plain = [w for w in words if w and not w.endswith(" ") and not w[0].isspace()]
        made = {w: self.ids(w[:-1] if w.endswith(" ") else f" {w}").tobytes() for w in words.difference(plain)}
        for i in range(0, len(plain), ASKED):
            some = plain[i : i + ASKED]
            ids = self.ids(" " + " ".join(some))
            at = (np.append(np.flatnonzero(self.after_space[ids]), len(ids)) * self.type.itemsize).tolist()
            raw = ids.tobytes()
            made.update((w, raw[a:b]) for w, a, b in zip(some, at[:-1], at[1:], strict=True))
        if len(self.known) < REMEMBERED:
            self.known.update((w, i) for w, i in made.items() if len(w) <= SHORT)
        return made

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts together, and their number in each text; null is empty."""
        texts = pc.fill_null(texts, "")
        split = pc.split_pattern(texts, " ")
        starts = np.asarray(split.offsets) - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        words, place = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), np.array(coded.indices)
        # a text's first word has no space before it, and a text that is encoded whole no other word
        place[starts[:-1]] = np.arange(len(words), len(words) + len(texts))
        whole = {}
        for i, text in enumerate(texts.to_pylist()):
            if self.inner_space.search(text) or any(token in text for token in self.special):
                whole[len(words)] = self.ids(text).tobytes()
                place[starts[i] + 1 : starts[i + 1]] = -1
            words.append(text.partition(" ")[0] + " ")
        ids = list(map(self.known.get, words))
        unknown = [i for i, known in enumerate(ids) if known is None]
        if unknown:
            made = self.learn({words[i] for i in unknown})
            for i in unknown:
                ids[i] = made[words[i]]
        for i, own in whole.items():
            ids[i] = own
        ids.append(b"")  # at place -1
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // self.type.itemsize
        begins = np.cumsum(lengths) - lengths
        n = lengths[place]
        before = np.cumsum(n) - n
        tokens = np.frombuffer(b"".join(ids), self.type)[np.arange(n.sum()) + np.repeat(begins[place] - before, n)]
        return tokens, np.add.reduceat(n, starts[:-1])


def pack(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """A block of documents with so many of the tokens ``ids`` each."""
    uses = np.bincount(ids)
    vocabulary = np.argsort(-uses, kind="stable")[: np.count_nonzero(uses)]
    places = np.zeros(len(uses), "<u4")
    places[vocabulary] = np.arange(len(vocabulary))
    numbers = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    numbers[: len(ids)] = places[ids]
    lengths = sum((numbers >= 1 << bits).astype(np.uint8) for bits in (8, 16, 24)).reshape(-1, 4)
    control = lengths[:, 0] | lengths[:, 1] << 2 | lengths[:, 2] << 4 | lengths[:, 3] << 6
    data = numbers.view(np.uint8)[STORED[control].ravel()]
    sizes = np.array([len(doc_ids), len(ids), len(vocabulary), len(data)], "<i8")
    parts = [sizes, doc_ids.astype("<i8"), counts.astype("<i8"), vocabulary.astype("<u4"), control, data]
    return b"".join(part.tobytes() for part in parts)


def unpack(content: memoryview) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, token counts, tokens of all of them) of each block of a file."""
    at = 0

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(content, kind, n, at)
        at += part.nbytes
        return part

    while at < len(content):
        n_docs, n_ids, n_words, n_data = take("<i8", 4).tolist()
        doc_ids, counts, vocabulary = take("<i8", n_docs), take("<i8", n_docs), take("<u4", n_words)
        control = take("u1", -(-n_ids // 4))
        numbers = np.zeros(4 * len(control), "<u4")
        numbers.view(np.uint8)[STORED[control].ravel()] = take("u1", n_data)
        yield doc_ids, counts, vocabulary[numbers[:n_ids]]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the token ids of all texts, each followed by ``end_id``, and return the list of files.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    ``folder`` must be new and reachable from all executors. Document ids are whole numbers; those
    missing come first, and rows of one id in the order of a hash of their texts. Null and empty
    texts have the end id alone. A file is put in place when it is complete, so that a task that
    is repeated leaves the same files.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)

    def blocks(encoder: WordEncoder, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, bytes]]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def packed() -> tuple[int, int, bytes]:
            ids, counts, tokens = map(np.concatenate, zip(*held))
            held.clear()
            return len(ids), len(tokens), pack(ids, counts, tokens)

        for batch in batches:
            for row, stop in text_slices(utf8(batch.column(1))[1], SLICE_BYTES):
                tokens, counts = encoder.encode(batch.column(1).slice(row, stop - row))
                tokens = np.insert(tokens, np.cumsum(counts), end_id)
                held.append((np.asarray(batch.column(0).slice(row, stop - row).fill_null(NO_ID)), counts + 1, tokens))
                if sum(len(t) for _, _, t in held) >= BLOCK_TOKENS:
                    yield packed()
        if held:
            yield packed()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _encoders:
            _encoders[path] = WordEncoder(path)
        store, root = fs.FileSystem.from_uri(f"{folder}/files")
        store.create_dir(root)
        part, number = TaskContext.get().partitionId(), 0
        made = blocks(_encoders[path], batches)
        block = next(made, None)
        while block:
            name, hidden = f"{part:06d}-{number:06d}.tokens", f"{root}/_{uuid.uuid4().hex}"
            size = n_docs = n_tokens = 0
            with store.open_output_stream(hidden) as out:
                while block and size < FILE_BYTES:
                    out.write(block[2])
                    n_docs, n_tokens, size = n_docs + block[0], n_tokens + block[1], size + len(block[2])
                    block = next(made, None)
            store.move(hidden, f"{root}/{name}")
            yield pa.RecordBatch.from_pylist([{"file": name, "n_docs": n_docs, "n_tokens": n_tokens}])
            number += 1

    rows.mapInArrow(write, "file string, n_docs long, n_tokens long").write.parquet(f"{folder}/list")
    return docs.sparkSession.read.parquet(f"{folder}/list")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in a folder of token files: the number of
    tokens before its own, and these as little-endian unsigned 32-bit numbers."""
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    files = spark.read.parquet(f"{folder}/list")
    if files.isEmpty():
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids binary")
    starts = files.select("file", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"))
    stored = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(f"{folder}/files")
    stored = stored.select(F.substring_index("path", "/", -1).alias("file"), "content").join(starts, "file").select("start", "content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                start = batch.column(0)[i].as_py()
                for doc_ids, counts, ids in unpack(memoryview(batch.column(1)[i].as_buffer())):
                    ends = np.concatenate([[0], np.cumsum(counts)])
                    content = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)])
                    known = pa.array(doc_ids, mask=doc_ids == NO_ID)
                    yield pa.RecordBatch.from_arrays([known, pa.array(start + ends[:-1]), pa.array(counts), content], names=["doc_id", "start", "n_tokens", "ids"])
                    start += int(ends[-1])

    return stored.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
