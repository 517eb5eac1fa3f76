"""Text and image encoders used by `operators.embedding`.

`builtin` needs no model weights and is the default. `neural` runs models exported to ONNX.
"""
