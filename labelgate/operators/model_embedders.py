"""Batch embedding models for ``BatchModelEmbedder``.

A caller normally passes a loader for a neural model (for example an ONNX
sentence encoder) that maps a list of texts to an (n, dim) array.  The stand-in
here needs no files or network: it counts hashed tokens like the lexical
embedder and projects the counts onto fixed pseudo-random directions, giving a
dense low-dimensional vector per text.
"""

from __future__ import annotations

import hashlib

import numpy as np

from labelgate.operators.index import BatchModelEmbedder

PROJECTION_DIM = 64
PROJECTION_SEED = 7


def _projection_model(dim: int, seed: int):
    import regex

    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((256, dim)) / np.sqrt(dim)
    token_re = regex.compile(r"[\p{L}\p{N}]+")
    cache: dict[str, int] = {}

    def bucket(tok: str) -> int:
        b = cache.get(tok)
        if b is None:
            b = int(hashlib.md5(tok.encode("utf-8")).hexdigest()[:8], 16) % 256
            cache[tok] = b
        return b

    def model(texts: list[str]) -> np.ndarray:
        counts = np.zeros((len(texts), 256))
        for i, text in enumerate(texts):
            for tok in token_re.findall(text.lower()):
                counts[i, bucket(tok)] += 1.0
        return counts @ directions

    return model


def projection_embedder(dim: int = PROJECTION_DIM, seed: int = PROJECTION_SEED) -> BatchModelEmbedder:
    """A deterministic stand-in batch model: hashed token counts times a fixed random projection."""
    return BatchModelEmbedder(f"projection-{dim}-seed{seed}", dim, lambda: _projection_model(dim, seed))


def _counting_model(dim: int):
    import regex

    token_re = regex.compile(r"[\p{L}\p{N}]+")

    def model(texts: list[str]) -> np.ndarray:
        counts = np.zeros((len(texts), dim))
        for row, text in zip(counts, texts, strict=True):
            for token in token_re.findall(text.lower()):
                row[int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16) % dim] += 1.0
        return counts

    return model


def counting_embedder(dim: int = 64) -> BatchModelEmbedder:
    """A stand-in batch model whose vectors hold hashed token counts."""
    return BatchModelEmbedder(f"standin-{dim}", dim, lambda: _counting_model(dim))
