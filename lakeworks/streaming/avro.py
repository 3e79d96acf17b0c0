"""Avro binary encoding of flat records for message keys and values.

When Spark's Avro module is on the classpath, ``to_avro``/``from_avro`` do
the work. Without it, a vectorised codec limited to flat records of int,
long, float and double fields runs over Arrow batches (``mapInArrow``): ints
and longs are zig-zag varints, floats and doubles little-endian IEEE, as the
Avro specification defines. It is not a general Avro library: no unions,
nested records, strings or schema evolution.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

_AVRO_TYPES = {T.IntegerType: "int", T.LongType: "long", T.FloatType: "float", T.DoubleType: "double"}


def avro_schema(name: str, schema: T.StructType) -> str:
    """The Avro record schema (JSON) of a flat struct of numeric fields."""
    fields = []
    for f in schema.fields:
        kind = _AVRO_TYPES.get(type(f.dataType))
        if kind is None:
            raise TypeError(f"field {f.name}: only int, long, float and double are supported")
        fields.append({"name": f.name, "type": kind})
    return json.dumps({"type": "record", "name": name, "fields": fields})


def spark_avro_available(df: DataFrame) -> bool:
    try:
        from pyspark.sql.avro.functions import to_avro

        df.sparkSession.range(1).select(to_avro(F.struct(F.lit(1).alias("x")))).collect()
        return True
    except Exception:
        return False


# --- vectorised codec over numpy arrays --------------------------------------

def _zigzag(values, bits: int):
    import numpy as np

    v = values.astype(np.int64)
    return ((v << 1) ^ (v >> (bits - 1))).astype(np.uint64) & np.uint64((1 << bits) - 1 if bits < 64 else 0xFFFFFFFFFFFFFFFF)


def _varint_bytes(z, width: int):
    """(rows, width) byte matrix and per-row lengths of unsigned varints."""
    import numpy as np

    n = len(z)
    out = np.zeros((n, width), dtype=np.uint8)
    lengths = np.ones(n, dtype=np.int64)
    rest = z.copy()
    for k in range(width):
        more = (rest >> np.uint64(7)) != 0
        out[:, k] = ((rest & np.uint64(0x7F)) | np.where(more, np.uint64(0x80), np.uint64(0))).astype(np.uint8)
        lengths = np.where(more, k + 2, lengths)
        rest = rest >> np.uint64(7)
    return out, np.minimum(lengths, width)


def encode_columns(columns: Sequence, kinds: Sequence[str]):
    """Avro-encode rows given column arrays; returns an Arrow binary array."""
    import numpy as np
    import pyarrow as pa

    blocks, lengths = [], []
    for values, kind in zip(columns, kinds):
        if kind in ("int", "long"):
            bits, width = (32, 5) if kind == "int" else (64, 10)
            b, ln = _varint_bytes(_zigzag(np.asarray(values), bits), width)
        else:
            dtype = "<f4" if kind == "float" else "<f8"
            b = np.ascontiguousarray(np.asarray(values, dtype=dtype)).view(np.uint8).reshape(len(values), -1)
            ln = np.full(len(values), b.shape[1], dtype=np.int64)
        blocks.append(b)
        lengths.append(ln)
    n = len(columns[0]) if columns else 0
    matrix = np.concatenate(blocks, axis=1) if blocks else np.zeros((n, 0), np.uint8)
    mask = np.concatenate([np.arange(b.shape[1])[None, :] < ln[:, None] for b, ln in zip(blocks, lengths)], axis=1)
    data = matrix[mask]
    row_len = mask.sum(axis=1)
    offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(row_len, out=offsets[1:])
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def decode_column(binary, kinds: Sequence[str]):
    """Decode an Arrow binary array of Avro records into numpy columns (null input gives null rows)."""
    import numpy as np

    arr = binary
    n = len(arr)
    valid = ~np.asarray(arr.is_null().to_numpy(zero_copy_only=False))
    offsets = np.frombuffer(arr.buffers()[1], dtype=np.int32)[arr.offset: arr.offset + n + 1].astype(np.int64)
    data_buf = arr.buffers()[2]
    data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, np.uint8)
    padded = np.concatenate([data, np.zeros(16, dtype=np.uint8)])
    pos = offsets[:-1].copy()
    out = []
    for kind in kinds:
        if kind in ("int", "long"):
            width = 5 if kind == "int" else 10
            z = np.zeros(n, dtype=np.uint64)
            active = np.ones(n, dtype=bool)
            for k in range(width):
                b = padded[pos].astype(np.uint64)
                z |= np.where(active, (b & np.uint64(0x7F)) << np.uint64(7 * k), np.uint64(0))
                pos = pos + active
                active = active & ((b & np.uint64(0x80)) != 0)
            v = (z >> np.uint64(1)).astype(np.int64) ^ -(z & np.uint64(1)).astype(np.int64)
            out.append(v.astype(np.int32 if kind == "int" else np.int64))
        else:
            size = 4 if kind == "float" else 8
            idx = pos[:, None] + np.arange(size)[None, :]
            raw = np.ascontiguousarray(padded[idx])
            out.append(raw.view("<f4" if kind == "float" else "<f8").reshape(n))
            pos = pos + size
    return out, valid


def encode_avro(df: DataFrame, key_fields: Sequence[str], value_fields: Sequence[str],
                key_name: str = "key", value_name: str = "value") -> DataFrame:
    """``key`` and ``value`` columns holding Avro binary records of the given fields.

    Rows with a null in any of the fields are skipped: the record types have
    no nullable fields.
    """
    fields = list(dict.fromkeys([*key_fields, *value_fields]))
    rows = df.select(*fields).dropna()
    if spark_avro_available(df):
        from pyspark.sql.avro.functions import to_avro

        return rows.select(to_avro(F.struct(*key_fields)).alias(key_name),
                           to_avro(F.struct(*value_fields)).alias(value_name))
    types = {f.name: f.dataType for f in rows.schema.fields}
    key_kinds = [_AVRO_TYPES[type(types[c])] for c in key_fields]
    value_kinds = [_AVRO_TYPES[type(types[c])] for c in value_fields]
    out_schema = T.StructType([T.StructField(key_name, T.BinaryType()), T.StructField(value_name, T.BinaryType())])

    def encode(batches):
        import pyarrow as pa

        for rb in batches:
            cols = {name: rb.column(i).to_numpy(zero_copy_only=False) for i, name in enumerate(rb.schema.names)}
            key = encode_columns([cols[c] for c in key_fields], key_kinds)
            value = encode_columns([cols[c] for c in value_fields], value_kinds)
            yield pa.RecordBatch.from_arrays([key, value], names=[key_name, value_name])

    return rows.mapInArrow(encode, out_schema)


def decode_avro(df: DataFrame, column: str, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Decode an Avro binary column against a flat record ``schema``; null messages are skipped."""
    present = df.where(F.col(column).isNotNull())
    if spark_avro_available(df):
        from pyspark.sql.avro.functions import from_avro

        return present.select(*keep, from_avro(F.col(column), avro_schema("record", schema)).alias("_r")).select(
            *keep, "_r.*")
    kinds = [_AVRO_TYPES[type(f.dataType)] for f in schema.fields]
    keep = list(keep)
    kept_fields = [present.schema[c] for c in keep]
    out_schema = T.StructType(kept_fields + list(schema.fields))

    def decode(batches):
        import pyarrow as pa

        for rb in batches:
            idx = rb.schema.get_field_index(column)
            cols, _ = decode_column(rb.column(idx), kinds)
            arrays = [rb.column(rb.schema.get_field_index(c)) for c in keep]
            arrays += [pa.array(c) for c in cols]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, *[f.name for f in schema.fields]])

    return present.select(*keep, column).mapInArrow(decode, out_schema)
