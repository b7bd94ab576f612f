"""Distributed SentencePiece encoding and decoding.

Documents that fit in one chunk are tokenized without a shuffle. Longer documents are split into chunks that are
distributed across the cluster. Each chunk produces a small transfer matrix, the matrices are grouped by document to
resolve the state at every chunk boundary, and each chunk is then backtraced independently.
"""

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, first, length, lit, md5, struct
from pyspark.sql.types import StructType

from wickline.llm.pieces.lattice import Chunk, Lattice, find_best_states
from wickline.llm.pieces.vocabulary import Vocabulary
from wickline.llm.support.arrays import (
    to_list_array,
    flatten_list_array,
    slice_by_weight,
)
from wickline.llm.support.tasks import (
    SLICE_BYTES,
    SOURCE_ROW,
    map_batches,
    map_groups,
    map_texts,
    to_utf8_bytes,
)
from wickline.storage.scratch import materialize

CHUNK_CHARS = 32_768

# Grouping key for a document's chunks: the id, the text's MD5 digest, and the number of input rows sharing both.
_DOCUMENT_SCHEMA = "document struct<doc_id: bigint, text_md5: string, copies: bigint>"
_TOKENS_SCHEMA = "token_ids array<int>, decoded_md5 string"


def default_model_path() -> str:
    """Return the path of the 32,000-piece model in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    chunk_chars: int = CHUNK_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize the full text of each row, returning `doc_id`, `token_ids` and `round_trips`.

    For BPE models, the ids match SentencePiece's output regardless of chunk size. For unigram models, they form a
    highest-scoring segmentation, and chunk size may affect tie-breaking. No BOS or EOS token is added, and user-defined
    symbols get no precedence.

    `round_trips` indicates whether decoding reproduces the text. It is false when the model's normalisation is lossy:
    for example, a literal `▁` decodes to a space.

    Null and empty texts produce no tokens. Null ids and duplicate rows are preserved, and empty input produces empty
    output. The model is broadcast, so only the driver needs access to `model_path`.
    """
    model = _broadcast_model(docs.sparkSession, model_path)
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        to_utf8_bytes(text_column).alias("text"),
    )
    fits_one_chunk = length("text") <= chunk_chars
    short_docs = map_texts(
        texts.filter(fits_one_chunk),
        "text",
        _document_key_columns(),
        partial(_tokenize_documents, model),
        _TOKENS_SCHEMA,
    )
    tokens = short_docs.union(
        _tokenize_chunked_documents(
            texts.filter(~fits_one_chunk), model, chunk_chars
        ).select(short_docs.columns)
    )
    return tokens.select(
        "doc_id",
        "token_ids",
        (col("text_md5") == col("decoded_md5")).alias("round_trips"),
    )


def decode(
    tokens: DataFrame,
    model_path: str | None = None,
    id_column: str = "doc_id",
    tokens_column: str = "token_ids",
) -> DataFrame:
    """Decode each row's token ids, returning `doc_id` and `text`.

    A null array decodes to null and an empty array to an empty string. Control ids are skipped, null or out-of-range
    ids decode to `⁇`, and invalid UTF-8 bytes become replacement characters. Duplicate rows are preserved.
    """
    rows = tokens.select(
        col(id_column).alias("doc_id"),
        col(tokens_column).cast("array<bigint>").alias("ids"),
    )
    decode_fn = partial(
        _decode_batches, _broadcast_model(tokens.sparkSession, model_path)
    )
    return map_batches(
        rows, decode_fn, StructType([rows.schema["doc_id"]]).add("text", "string")
    )


def _tokenize_chunked_documents(
    texts: DataFrame, model: Broadcast, chunk_chars: int
) -> DataFrame:
    schema = "number int, chunk struct<text: string, start: int, end: int>"
    chunks = (
        map_texts(
            texts,
            "text",
            _document_key_columns(),
            partial(_split_into_chunks, model, chunk_chars),
            schema,
        )
        .groupBy("doc_id", "text_md5", "number")
        .agg(first("chunk").alias("chunk"), count("*").alias("copies"))
        .select(
            struct("doc_id", "text_md5", "copies").alias("document"), "number", "chunk"
        )
    )
    chunks = materialize(chunks, "chunks")
    key_schema = f"{_DOCUMENT_SCHEMA}, number int"
    matrices = map_batches(
        chunks,
        partial(_compute_transfer_matrices, model),
        f"{key_schema}, matrix array<array<double>>",
    )
    states = map_groups(
        matrices,
        ["document"],
        _resolve_boundary_states,
        f"{key_schema}, entering int, leaving int",
    )
    chunks_with_states = chunks.join(states, ["document", "number"])
    chunk_tokens = map_batches(
        chunks_with_states,
        partial(_backtrace_chunks, model),
        f"{key_schema}, ids array<int>",
    )
    merged = map_groups(
        chunk_tokens,
        ["document"],
        partial(_merge_chunks, model),
        f"{_DOCUMENT_SCHEMA}, {_TOKENS_SCHEMA}",
    )
    return merged.select(
        "document.*", "*", explode(F.sequence(lit(1), "document.copies"))
    )


def _document_key_columns() -> list[Column]:
    return [col("doc_id"), md5("text").alias("text_md5")]


def _broadcast_model(spark: SparkSession, model_path: str | None) -> Broadcast:
    return spark.sparkContext.broadcast(
        Path(model_path or default_model_path()).read_bytes()
    )


@lru_cache(maxsize=1)
def _load_lattice(model: bytes) -> Lattice:
    return Lattice(Vocabulary(model))


def _tokenize_documents(model: Broadcast, texts: list[str]) -> dict:
    lattice = _load_lattice(model.value)
    return _with_digests(
        lattice.vocabulary,
        lattice.best_paths([lattice.vocabulary.normalise(text) for text in texts]),
    )


def _split_into_chunks(model: Broadcast, chunk_chars: int, texts: list[str]) -> dict:
    lattice = _load_lattice(model.value)
    chunk_rows = [
        (row_index, chunk_index, tuple(chunk))
        for row_index, text in enumerate(texts)
        for chunk_index, chunk in enumerate(
            lattice.chunks(lattice.vocabulary.normalise(text), chunk_chars)
        )
    ]
    return dict(zip((SOURCE_ROW, "number", "chunk"), zip(*chunk_rows)))


def _compute_transfer_matrices(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lattice = _load_lattice(model.value)
    for batch in batches:
        matrices = [
            lattice.transfer_matrix(Chunk(**chunk.as_py())).tolist()
            for chunk in batch["chunk"]
        ]
        yield batch.select(["document", "number"]).append_column(
            "matrix", pa.array(matrices)
        )


def _resolve_boundary_states(chunks: pa.Table) -> dict:
    chunks = chunks.sort_by("number")
    states = find_best_states([np.array(matrix.as_py()) for matrix in chunks["matrix"]])
    return {
        "document": chunks["document"],
        "number": chunks["number"],
        "entering": states[:-1],
        "leaving": states[1:],
    }


def _backtrace_chunks(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lattice = _load_lattice(model.value)
    for batch in batches:
        rows = zip(
            batch["chunk"], batch["entering"].to_pylist(), batch["leaving"].to_pylist()
        )
        ids = [
            lattice.backtrace([Chunk(**chunk.as_py())], states)
            for chunk, *states in rows
        ]
        yield batch.select(["document", "number"]).append_column("ids", pa.array(ids))


def _merge_chunks(model: Broadcast, chunks: pa.Table) -> dict:
    ids, _ = flatten_list_array(chunks.sort_by("number")["ids"])
    tokens = _with_digests(_load_lattice(model.value).vocabulary, [ids])
    return {"document": chunks["document"][:1], **tokens}


def _with_digests(vocabulary: Vocabulary, sequences: list[np.ndarray]) -> dict:
    token_ids = to_list_array(
        np.concatenate(sequences), [len(sequence) for sequence in sequences]
    )
    digests = [
        hashlib.md5(text.encode(), usedforsecurity=False).hexdigest()
        for text in vocabulary.decode(token_ids)
    ]
    return {"token_ids": token_ids, "decoded_md5": digests}


def _decode_batches(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = _load_lattice(model.value).vocabulary
    for batch in batches:
        for row_slice in slice_by_weight(
            batch["ids"].value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
        ):
            rows = batch.take(np.arange(row_slice.start, row_slice.stop))
            yield rows.select(["doc_id"]).append_column(
                "text", pa.array(vocabulary.decode(rows["ids"]), pa.string())
            )
