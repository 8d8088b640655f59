"""Token files: flat unsigned integers with 64-bit document offsets, made for memory-mapping.

A folder holds, for each part, ``<part>.bin`` (the ids of its documents one after another, as
little-endian unsigned 16-bit integers where the vocabulary fits, else 32-bit), ``<part>.idx``
(where each document starts and the last one ends, in ids from the start of the part, 64-bit) and
``<part>.doc`` (each document's id, 64-bit), and one ``manifest.json`` with the parts in order.
``base`` in it is the number of ids in all parts before, a prefix sum over the parts.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.llm.pieces import PieceEncoder, text_batches

READ_DOCS = 10_000
JOINED = 10_000


@lru_cache(maxsize=1)
def _encoder(spec: str) -> PieceEncoder:
    """The tokenizers library behind a memory of known pieces, one in each Python worker.

    New pieces are joined to one long text, as the library works much faster on one text than on
    many small ones. The byte lengths of the tokens tell where each piece ends.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()}
    size = np.zeros(max([*tokenizer.get_vocab().values(), *special]) + 1, dtype=np.int64)
    for token, i in tokenizer.get_vocab().items():
        size[i] = len(special[i].encode()) if i in special else len(token)  # a letter stands for a byte

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Only a piece that starts with a space after one that ends without can't join with it.
        joined = np.array([p[:1] == " " and not p[-1].isspace() for p in pieces], dtype=bool)
        text = [p for p, j in zip(pieces, joined) if j]
        apart = [p for p, j in zip(pieces, joined) if not j]
        each = [e.ids for e in tokenizer.encode_batch_fast(apart, add_special_tokens=False)]
        runs = [text[i:i + JOINED] for i in range(0, len(text), JOINED)]  # the library needs far more memory than the text
        parts = [np.array(tokenizer.encode_batch_fast(["".join(r)], add_special_tokens=False)[0].ids, dtype=np.int64) for r in runs]
        together = np.concatenate([*parts, np.empty(0, dtype=np.int64)])
        ends = np.searchsorted(np.cumsum(size[together]), np.cumsum([len(p.encode()) for p in text]), side="left") + 1
        lengths = np.zeros(len(pieces), dtype=np.int64)
        lengths[joined] = np.diff(ends, prepend=0)
        lengths[~joined] = [len(x) for x in each]
        ids = np.empty(int(lengths.sum()), dtype=np.int64)
        own = np.repeat(joined, lengths)
        ids[own] = together
        ids[~own] = [i for x in each for i in x]
        return ids, lengths

    return PieceEncoder(encode, max_pieces=700_000)


def _local(folder: str) -> str:
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"token files are memory-mapped and need a folder mounted on every machine, not {folder}")
    return url.path


def _put(path: str, array: np.ndarray, mode: str) -> None:
    with open(path, mode) as f:
        array.tofile(f)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text with the tokenizers library and write token files in ascending ``doc_id`` order.

    ``end_id`` closes each document. ``folder`` must not hold a manifest yet and must be mounted on
    every machine (a shared disk). Documents without ``doc_id`` come first, repeated ids lie next to
    each other in the order of their texts, a null or empty text holds only ``end_id``, and an empty
    table gives a manifest without parts. Other columns of ``docs`` are ignored.

    Rows are range-partitioned by id, so that parts are in order. A task writes files under a name
    of its own and reports it with its result; files of lost or repeated tasks are never listed.
    """
    path = _local(folder)
    os.makedirs(path, exist_ok=True)
    if os.path.exists(f"{path}/manifest.json"):
        raise FileExistsError(f"{folder} holds token files already")
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    vocabulary = json.loads(spec)
    top = max([end_id, *vocabulary["model"]["vocab"].values(), *(t["id"] for t in vocabulary.get("added_tokens", []))])
    width = "<u2" if top < 1 << 16 else "<u4"
    sent = docs.sparkSession.sparkContext.broadcast(spec)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        encode, docs_done, nulls, ids_done = _encoder(sent.value), 0, 0, 0
        os.makedirs(path, exist_ok=True)
        for whole in batches:
            for batch, texts in text_batches(whole, max_bytes=8 << 20):
                ids, bounds = encode(texts)
                ends = bounds[1:] + np.arange(1, len(bounds))
                out = np.full(len(ids) + len(texts), end_id, dtype=width)
                body = np.ones(len(out), dtype=bool)
                body[ends - 1] = False
                out[body] = ids
                _put(f"{path}/{name}.bin", out, "ab")
                starts = np.concatenate([[0] if not docs_done else [], ids_done + ends]).astype("<i8")
                _put(f"{path}/{name}.idx", starts, "ab")
                doc = batch.column("doc_id")
                _put(f"{path}/{name}.doc", doc.fill_null(0).to_numpy().astype("<i8"), "ab")
                docs_done, nulls, ids_done = docs_done + len(texts), nulls + doc.null_count, ids_done + len(out)
        if docs_done:
            yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "docs": [docs_done], "nulls": [nulls], "ids": [ids_done]})

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text"))
    parts = sorted(ordered.mapInArrow(write, "part long, name string, docs long, nulls long, ids long").collect())
    bases = accumulate((p["ids"] for p in parts), initial=0)
    manifest = {"width": width, "parts": [{**p.asDict(), "base": base} for p, base in zip(parts, bases)]}
    with open(f"{path}/manifest.tmp", "w", encoding="utf-8") as f:
        json.dump(manifest, f)
    os.replace(f"{path}/manifest.tmp", f"{path}/manifest.json")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the token files in ``folder``, read through memory maps.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``
    (over its ids as little-endian unsigned 32-bit integers), the last closing id included.
    """
    path = _local(folder)
    with open(f"{path}/manifest.json", encoding="utf-8") as f:
        manifest = json.load(f)
    width, schema = manifest["width"], "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not manifest["parts"]:
        return spark.createDataFrame([], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in batch.to_pylist()):
            file = f"{path}/{part['name']}"
            ids, starts, doc = (np.memmap(f"{file}.{kind}", dtype=t, mode="r") for kind, t in (("bin", width), ("idx", "<i8"), ("doc", "<i8")))
            for at in range(0, len(doc), READ_DOCS):
                own = starts[at:at + READ_DOCS + 1]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc[at:at + READ_DOCS], mask=np.arange(at, at + len(own) - 1) < part["nulls"]),
                    "start": part["base"] + own[:-1],
                    "n_tokens": np.diff(own),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(own[:-1], own[1:])], pa.int64()),
                })

    parts = [(p["name"], p["nulls"], p["base"]) for p in manifest["parts"]]
    return (spark.createDataFrame(parts, "name string, nulls long, base long").repartition(len(parts))
            .mapInArrow(read, schema))
