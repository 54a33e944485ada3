"""Helpers for writing minimal ONNX models so that tests do not need a trained network."""

from collections.abc import Sequence
from pathlib import Path

FLOAT, INTEGER_LIST = 1, 7


def write_model(
    path: Path, input_shape: Sequence[int], *nodes: tuple[str, Sequence[str], str, dict]
) -> str:
    """Write a model with input `x` and output `y` from (operator, inputs, output, integer-list attributes) nodes."""
    dimensions = b"".join(
        _encode_field(1, _encode_field(1, size)) for size in input_shape
    )
    graph = b"".join(
        _encode_field(1, _encode_node(*node)) for node in nodes
    ) + _encode_field(2, "test")
    graph += _encode_field(
        11,
        _encode_field(1, "x")
        + _encode_field(
            2, _encode_field(1, _encode_field(1, FLOAT) + _encode_field(2, dimensions))
        ),
    )
    graph += _encode_field(
        12,
        _encode_field(1, "y")
        + _encode_field(2, _encode_field(1, _encode_field(1, FLOAT))),
    )
    path.write_bytes(
        _encode_field(1, 8)
        + _encode_field(7, graph)
        + _encode_field(8, _encode_field(2, 13))
    )
    return str(path)


def _encode_node(
    operator: str, inputs: Sequence[str], output: str, attributes: dict
) -> bytes:
    node = (
        b"".join(_encode_field(1, name) for name in inputs)
        + _encode_field(2, output)
        + _encode_field(4, operator)
    )
    for name, values in attributes.items():
        encoded_values = b"".join(_encode_field(8, value) for value in values)
        node += _encode_field(
            5, _encode_field(1, name) + encoded_values + _encode_field(20, INTEGER_LIST)
        )
    return node


def _encode_field(field_number: int, value: int | str | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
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
