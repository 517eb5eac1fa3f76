"""Built-in encoders that need no model weights.

They capture word overlap and colour similarity, not semantics. For semantic search, pass an
encoder from `encoders.neural` to the jobs.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd

from reelmill.sources.schemas import CHUNKS, FRAMES

# Kana and Han are written without spaces, so each of their characters counts as a word.
_CJK_RANGES = "\u3040-\u30ff\u4e00-\u9fff"
_WORD_PATTERN = re.compile(rf"[^\W{_CJK_RANGES}]+|[{_CJK_RANGES}]")


@dataclass(frozen=True)
class HashingTextEncoder:
    """Signed feature hashing of words (Weinberger et al., 2009) with sublinear term frequency.

    A low-weight hash of the full text is added to distinguish texts with the same words and to
    give texts with no words a non-zero vector.
    """

    size: int = CHUNKS.size
    seed: int = 0

    @property
    def name(self) -> str:
        return f"hashed-words/{self.seed}"

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        words = [_WORD_PATTERN.findall(text.lower()) for text in texts]
        text_ids = np.repeat(
            np.arange(len(texts)), [len(text_words) for text_words in words]
        )
        codes, vocabulary = pd.factorize(
            np.array(list(chain.from_iterable(words)), object)
        )
        pairs, counts = np.unique(codes * len(texts) + text_ids, return_counts=True)
        word_idx, text_idx = np.divmod(pairs, len(texts))
        vectors = np.zeros((len(texts), self.size))
        self._scatter(
            vectors, text_idx, _hash_texts(vocabulary)[word_idx], 1 + np.log(counts)
        )
        self._scatter(vectors, np.arange(len(texts)), _hash_texts(texts), 0.03)
        return vectors

    def _scatter(
        self,
        vectors: np.ndarray,
        rows: np.ndarray,
        hashes: np.ndarray,
        weights: np.ndarray | float,
    ) -> None:
        """Add each weight to three signed hash buckets to reduce the impact of collisions."""
        hashes = hashes * np.uint64(2 * self.seed + 1)
        for shift in (0, 21, 42):
            bits = (hashes >> shift & 0x1FFFFF).astype(np.int64)
            signed_weights = np.where(bits & 1, weights, -weights)
            np.add.at(vectors, (rows, (bits >> 1) % self.size), signed_weights)


@dataclass(frozen=True)
class ThumbnailImageEncoder:
    """Random Fourier features (Rahimi and Recht, 2007) of a small thumbnail.

    The thumbnail is computed by average pooling. Cosine similarity between two vectors decreases
    smoothly as the colour distance between their thumbnails increases.
    """

    size: int = FRAMES.size
    side: int = 8
    seed: int = 0

    @property
    def name(self) -> str:
        return f"thumbnail-{self.side}/{self.seed}"

    @cached_property
    def _waves(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        signs = rng.choice(np.float32([-1, 1]), (3 * self.side**2, self.size))
        return signs, rng.uniform(0, 2 * np.pi, self.size).astype(np.float32)

    def __call__(self, images: np.ndarray) -> np.ndarray:
        signs, phases = self._waves
        thumbnails = self._thumbnails(images).reshape(len(images), -1)
        # Sums of uint8 values are exact, so identical images get identical vectors in any batch.
        return np.cos(
            thumbnails @ signs / np.float32(48 * np.sqrt(len(signs))) + phases
        )

    def _thumbnails(self, images: np.ndarray) -> np.ndarray:
        """Average-pool images to uint8 thumbnails. In tiny images, blocks may share a pixel."""
        sums, block_sizes = images, []
        for axis in (1, 2):
            edges = np.arange(self.side + 1) * images.shape[axis] // self.side
            sums = np.add.reduceat(sums, edges[:-1], axis=axis, dtype=np.int64)
            block_sizes.append(np.maximum(np.diff(edges), 1))
        return np.rint(sums / np.outer(*block_sizes)[..., None]).astype(np.uint8)


def _hash_texts(texts: Sequence[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(texts, object), categorize=False)
