"""Stub models for tests. The ONNX models are serialized directly as protocol buffers."""

import sys
from pathlib import Path

import numpy as np
from pyspark import cloudpickle
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from reelmill.sources.media import DecodedVideo, SpeechModel

WORDS = ["[UNK]", "[CLS]", "[SEP]", "red", "fox", "blue", "whale", "w0", "w1"]

_FLOAT, _INT64 = 1, 7
_SPEECH_SEGMENT = {"id": 0, "start": 0.0, "end": 1.0, "text": "red fox"}

SPEECH = SpeechModel(
    "parrot",
    lambda _: {"text": "red fox", "language": "en", "segments": [_SPEECH_SEGMENT]},
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_pixels(content: bytes) -> DecodedVideo:
    """Decode raw bytes as a 1 fps video of single-pixel frames."""
    return DecodedVideo(
        1.0, len(content) // 3, np.frombuffer(content, np.uint8).reshape(-1, 1, 1, 3)
    )


def write_text_model(folder: Path, size: int = 384) -> np.ndarray:
    """Write a token embedding model and its tokenizer, and return the embedding matrix."""
    embeddings = (
        np.random.default_rng(0).normal(size=(len(WORDS), size)).astype(np.float32)
    )
    _write(
        folder,
        [("Gather", ["weights", "input_ids"], "output")],
        embeddings,
        "input_ids",
        _INT64,
    )
    tokenizer = Tokenizer(
        models.WordLevel(
            {word: token_id for token_id, word in enumerate(WORDS)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 2), ("[CLS]", 1))
    tokenizer.enable_truncation(5)
    tokenizer.save(str(folder / "tokenizer.json"))
    return embeddings


def write_image_model(folder: Path, weights: np.ndarray) -> None:
    """Write a model that multiplies its flattened input by `weights`."""
    node_specs = [
        ("Flatten", ["pixel_values"], "flat"),
        ("MatMul", ["flat", "weights"], "output"),
    ]
    _write(folder, node_specs, weights.astype(np.float32), "pixel_values", _FLOAT)


def _write(
    folder: Path,
    node_specs: list[tuple],
    weights: np.ndarray,
    input_name: str,
    input_type: int,
) -> None:
    nodes = [
        _encode_message({1: inputs, 2: [output], 4: [op_type]})
        for op_type, inputs, output in node_specs
    ]
    tensor = _encode_message(
        {1: weights.shape, 2: [_FLOAT], 8: ["weights"], 9: [weights.tobytes()]}
    )
    io_fields = {
        11: [_encode_value_info(input_name, input_type)],
        12: [_encode_value_info("output", _FLOAT)],
    }
    graph = _encode_message({1: nodes, 2: ["tiny"], 5: [tensor]} | io_fields)
    folder.mkdir(exist_ok=True)
    (folder / "model.onnx").write_bytes(
        _encode_message({1: [8], 7: [graph], 8: [_encode_message({2: [17]})]})
    )


def _encode_value_info(name: str, elem_type: int) -> bytes:
    return _encode_message(
        {1: [name], 2: [_encode_message({1: [_encode_message({1: [elem_type]})]})]}
    )


def _encode_message(fields: dict[int, list]) -> bytes:
    return b"".join(
        _encode_field(field_number, value)
        for field_number, values in fields.items()
        for value in values
    )


def _encode_field(field_number: int, value: int | str | bytes) -> bytes:
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
