"""Scalar quantization of vectors, with a per-vector bound on the angular error.

A code is a quarter of the size of a float vector. Angles obey the triangle inequality, so most pairs
can be accepted or rejected from their codes alone. Only borderline pairs need the original vectors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelmill.llm.arrays import from_binary_array
from reelmill.llm.embeddings import normalize_rows
from reelmill.operators.batches import Columns, pack_matrix

SCHEMA = "code binary, blur float"

# int8 quantization has an error of up to about 0.01 radians, so angles below this one use int16.
_NARROW_ANGLE = 0.2

# Tolerance that covers the floating-point error of computing an angle from its cosine.
_ANGLE_SLACK = 1e-6


@dataclass(frozen=True)
class DirectionCodes:
    """A quantizer for vectors of dimension `size`, precise enough to compare at `angle` radians."""

    size: int
    angle: float

    @property
    def number_type(self) -> str:
        return "<i2" if self.angle < _NARROW_ANGLE else "i1"

    def encode(self, unit_vectors: np.ndarray) -> Columns:
        """Return each unit vector's quantized `code` and its angular error bound, `blur`."""
        scales = np.iinfo(self.number_type).max / np.abs(unit_vectors).max(
            axis=1, keepdims=True
        )
        quantized = np.rint(unit_vectors * scales)
        max_error = (
            cosines_to_angles(np.vecdot(unit_vectors, normalize_rows(quantized)))
            + _ANGLE_SLACK
        )
        return {
            "code": pack_matrix(quantized.astype(self.number_type)),
            "blur": max_error.astype(np.float32),
        }

    def decode(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the decoded unit vectors and their angular error bounds."""
        values, _ = from_binary_array(table["code"].combine_chunks(), self.number_type)
        matrix = values.reshape(-1, self.size).astype(np.float64)
        return normalize_rows(matrix), table["blur"].to_numpy().astype(np.float64)


def cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    """Convert cosines to angles, first clipping to [-1, 1] to allow for rounding error."""
    return np.arccos(np.clip(cosines, -1, 1))
