"""Embed text as unit vectors. An encoder is any picklable callable that maps a list of texts to vectors."""

import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.types import StructField, StructType

from cratewise.schemas import EMBEDDING_DIM, VECTOR
from cratewise.search.points import slice_batches

Encoder = Callable[[list[str]], Sequence[Sequence[float]] | np.ndarray]

# A small public sentence model whose output dimension matches the product table's embeddings.
DEFAULT_MODEL = "all-MiniLM-L6-v2"


class EncoderMismatchError(ValueError):
    """Raised on an attempt to compare vectors from different encoders, which would give meaningless distances."""


class SentenceEncoder:
    """An encoder backed by a pretrained `sentence-transformers` model. The package must be installed on executors."""

    def __init__(self, model_name: str = DEFAULT_MODEL):
        self.model_name = model_name

    @cached_property
    def _model(self):
        from sentence_transformers import SentenceTransformer

        return SentenceTransformer(self.model_name)

    def __call__(self, texts: list[str]) -> np.ndarray:
        return self._model.encode(texts)


def spelling_encoder(texts: list[str]) -> np.ndarray:
    """Encode texts as hashed character trigrams. Needs no model, but captures only lexical similarity."""
    word_vectors: dict[str, np.ndarray] = {}
    vectors = np.zeros((len(texts), EMBEDDING_DIM))
    for vector, text in zip(vectors, texts):
        for word in text.lower().replace(",", " ").split():
            if word not in word_vectors:
                buckets = [
                    zlib.crc32(f" {word} "[i : i + 3].encode()) % EMBEDDING_DIM
                    for i in range(len(word))
                ]
                word_vectors[word] = np.bincount(buckets, minlength=EMBEDDING_DIM)
            vector += word_vectors[word]
        # Add a small hash-based perturbation to distinguish texts that differ only in case, word order or spacing.
        weight_hash, bucket = divmod(zlib.crc32(text.encode()), EMBEDDING_DIM)
        vector[bucket] += 0.05 + weight_hash % 1000 / 20_000
    return vectors


def embed_text(text: Column, encoder: Encoder) -> Column:
    """Return the L2-normalized embedding of each text, encoded in batches of a few hundred. Null text gives null.

    A zero vector normalizes to NaNs, which the warehouse rejects and searches skip.
    """

    @arrow_udf(VECTOR)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches):
            texts = batch.dictionary_encode()
            raw_vectors = (
                encoder(texts.dictionary.to_pylist()) if len(texts.dictionary) else []
            )
            with np.errstate(invalid="ignore"):
                unit_vectors = [
                    (v / np.linalg.norm(v)).astype(np.float32)
                    for v in (np.asarray(v, np.float64) for v in raw_vectors)
                ]
            yield pa.array(unit_vectors, pa.list_(pa.float32())).take(texts.indices)

    return encode(text)


def get_encoder_name(encoder: Encoder) -> str:
    """Return the name recorded with an encoder's vectors: its `model_name`, or else its function or class name."""
    return getattr(encoder, "model_name", None) or getattr(
        encoder, "__name__", type(encoder).__name__
    )


def with_embedding(df: DataFrame, text: Column, encoder: Encoder) -> DataFrame:
    """Add an `embedding` column computed from `text` and an `encoder` column with the encoder's name."""
    return df.withColumns(
        {
            "embedding": embed_text(text, encoder),
            "encoder": lit(get_encoder_name(encoder)),
        }
    )


def with_encoder_metadata(schema: StructType, encoder: Encoder) -> StructType:
    """Return the schema with the encoder's name recorded in the metadata of the `embedding` column."""
    metadata = {"encoder": get_encoder_name(encoder)}
    return StructType(
        [
            (
                StructField(f.name, f.dataType, f.nullable, metadata)
                if f.name == "embedding"
                else f
            )
            for f in schema
        ]
    )


def get_encoder_from_metadata(df: DataFrame) -> str | None:
    """Return the encoder name set by `with_encoder_metadata`, or None if unset or there is an `encoder` column."""
    return (
        None
        if "encoder" in df.columns
        else df.schema["embedding"].metadata.get("encoder")
    )


def get_distinct_encoders(df: DataFrame) -> set[str | None]:
    """Return up to two distinct encoder names for the embeddings in `df`. None means no encoder was recorded."""
    if metadata_encoder := get_encoder_from_metadata(df):
        df = df.withColumn("encoder", lit(metadata_encoder))
    if "encoder" not in df.columns:
        return {None}
    return {
        name
        for (name,) in df.filter(col("embedding").isNotNull())
        .select("encoder")
        .distinct()
        .take(2)
    }


def require_single_encoder(encoder_names: set[str | None]) -> None:
    """Raise `EncoderMismatchError` if there is more than one encoder. None (unknown) counts as a distinct encoder."""
    if len(encoder_names) > 1:
        joined_names = " and ".join(
            sorted(name or "an unknown encoder" for name in encoder_names)
        )
        raise EncoderMismatchError(
            f"vectors of {joined_names} cannot be compared; encode everything with one of them"
        )
