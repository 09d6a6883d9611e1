"""Serialize arrays to bytes so the JVM can store and shuffle them without per-element work."""

import io

import numpy as np
import pyarrow as pa


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast ``values`` to the smallest dtype that represents them exactly."""
    for dtype in (np.uint8, np.uint16, np.uint32, np.float32):
        with np.errstate(invalid="ignore", over="ignore"):
            downcast = values.astype(dtype)
            if np.array_equal(downcast.astype(values.dtype), values):
                return downcast
    return values


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays in order. Concatenating two results also gives a valid payload."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.getvalue()


def unpack_arrays(value: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize the output of :func:`pack_arrays`."""
    return _read_arrays(value.as_buffer())


def _read_arrays(buffer: pa.Buffer) -> list[np.ndarray]:
    reader, arrays = pa.BufferReader(buffer), []
    while reader.tell() < reader.size():
        arrays.append(np.load(reader))
    return arrays


def compress_arrays(*arrays: np.ndarray) -> np.ndarray:
    """Serialize and compress arrays into a single byte array."""
    packed = pack_arrays(*arrays)
    # Byte shuffle: most values take two bytes, and the high bytes compress far better separately.
    compressed = pa.compress(packed[0::2] + packed[1::2], "zstd", asbytes=True)
    return np.frombuffer(len(packed).to_bytes(8, "little") + compressed, np.uint8)


def decompress_arrays(compressed: np.ndarray) -> list[np.ndarray]:
    """Decompress and deserialize the output of :func:`compress_arrays`."""
    packed = np.empty(int.from_bytes(compressed[:8].tobytes(), "little"), np.uint8)
    shuffled_bytes = np.frombuffer(
        pa.decompress(compressed[8:], len(packed), "zstd"), np.uint8
    )
    packed[0::2], packed[1::2] = np.array_split(shuffled_bytes, 2)
    return _read_arrays(pa.py_buffer(packed))


def pack_matrix(matrix: np.ndarray) -> bytes:
    """Serialize a matrix in column-major order as a bitmask and its nonzero values."""
    nonzero_mask = matrix.T != 0
    return pack_arrays(
        np.array(nonzero_mask.shape), np.packbits(nonzero_mask), matrix.T[nonzero_mask]
    )


def unpack_matrix(value: pa.BinaryScalar) -> np.ndarray:
    """Deserialize the output of :func:`pack_matrix`."""
    shape, nonzero_mask, nonzero_values = unpack_arrays(value)
    flat = np.zeros(shape.prod())
    flat[np.unpackbits(nonzero_mask, count=len(flat)).view(bool)] = nonzero_values
    return flat.reshape(shape).T
