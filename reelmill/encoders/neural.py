"""Encoders that run a sentence or image model exported to ONNX.

Every executor needs the `onnx` extra and the model files at the same path, for example via
`spark-submit --archives` or a shared mount. Tasks are serialized with the model's path rather
than its weights; the model is loaded lazily on the first row.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from pathlib import PurePath

import numpy as np

# RGB mean and standard deviation expected by CLIP models (Radford et al., 2021).
CLIP_MEAN = (0.48145466, 0.4578275, 0.40821073)
CLIP_STD = (0.26862954, 0.26130258, 0.27577711)

_INFERENCE_BATCH_SIZE = 32


@dataclass(frozen=True)
class _OnnxModel:
    """Wrapper for a folder's 'model.onnx'. One thread suits Spark's default of a task per core."""

    folder: str
    threads: int = 1

    @property
    def name(self) -> str:
        """Encoder name, taken from the folder name. Use a distinct one per model and version."""
        return f"onnx/{PurePath(self.folder).name}"

    def __getstate__(self) -> dict:
        return asdict(self)

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = self.threads
        available = onnxruntime.get_available_providers()
        providers = [
            p
            for p in ("CUDAExecutionProvider", "CPUExecutionProvider")
            if p in available
        ]
        return onnxruntime.InferenceSession(
            f"{self.folder}/model.onnx", options, providers
        )

    def _run(self, **inputs: np.ndarray) -> np.ndarray:
        """Run inference and return the first output, ignoring inputs the model does not declare."""
        input_feed = {
            node.name: inputs[node.name] for node in self._session.get_inputs()
        }
        return self._session.run(None, input_feed)[0]


@dataclass(frozen=True)
class OnnxTextEncoder(_OnnxModel):
    """The mean of a transformer's token vectors. The folder also holds 'tokenizer.json'.

    A text of more than `window` tokens is read in several windows, so all of it counts.
    """

    window: int = 256

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{self.folder}/tokenizer.json")
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        windows_by_text = [self._windows(text) for text in texts]
        windows = [
            window for text_windows in windows_by_text for window in text_windows
        ]
        starts = range(0, len(windows), _INFERENCE_BATCH_SIZE)
        sums = np.concatenate(
            [self._sums(windows[i : i + _INFERENCE_BATCH_SIZE]) for i in starts]
        )
        text_offsets = np.cumsum([0, *map(len, windows_by_text)])[:-1]
        token_counts = np.add.reduceat(list(map(len, windows)), text_offsets)
        return np.add.reduceat(sums, text_offsets) / token_counts[:, None]

    def _windows(self, text: str) -> list[list[int]]:
        """Tokenize text into windows of token ids, each with the model's start and end tokens."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(
            self.window - self._tokenizer.num_special_tokens_to_add(False)
        )
        first_window = self._tokenizer.post_process(encoding)
        return [window.ids for window in (first_window, *first_window.overflowing)]

    def _sums(self, windows: list[list[int]]) -> np.ndarray:
        """Sum the token embeddings in each window, excluding padding."""
        lengths = np.array(list(map(len, windows)))
        mask = np.arange(lengths.max()) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = np.concatenate(windows)
        embeddings = self._run(
            input_ids=ids,
            attention_mask=mask.astype(np.int64),
            token_type_ids=np.zeros_like(ids),
        )
        return (embeddings * mask[..., None]).sum(axis=1)


@dataclass(frozen=True)
class OnnxImageEncoder(_OnnxModel):
    """Image encoder whose `pixel_values` input is a square centre crop resized to `side` pixels."""

    side: int = 224
    mean: tuple[float, float, float] = CLIP_MEAN
    deviation: tuple[float, float, float] = CLIP_STD

    def __call__(self, images: np.ndarray) -> np.ndarray:
        height, width = images.shape[1:3]
        w_y, w_x = (
            _bicubic_weights(n, min(height, width), self.side) for n in (height, width)
        )
        chw_images = (image.transpose(2, 0, 1) for image in images)
        crops = (
            np.stack([w_y @ channels @ w_x.T for channels in chw_images]).clip(0, 255)
            / 255
        )
        mean, std = np.float32([self.mean, self.deviation])[..., None, None]
        return self._run(pixel_values=(crops - mean) / std)


def _bicubic_weights(input_size: int, crop_size: int, output_size: int) -> np.ndarray:
    """Return weights that resize the central `crop_size` of `input_size` pixels to `output_size`.

    The bicubic kernel (Keys, 1981) is widened when downsampling so that no pixel is skipped.
    """
    scale = crop_size / output_size
    centres = (input_size - crop_size) / 2 + (np.arange(output_size) + 0.5) * scale
    distance = np.abs(np.arange(input_size) + 0.5 - centres[:, None]) / max(scale, 1)
    near = np.polyval([1.5, -2.5, 0, 1], distance)
    far = np.polyval([-0.5, 2.5, -4, 2], distance)
    weights = np.select([distance < 1, distance < 2], [near, far])
    return (weights / weights.sum(axis=1, keepdims=True)).astype(np.float32)
