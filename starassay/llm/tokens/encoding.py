"""SentencePiece encoding and decoding of DataFrames, with the tokenizers library as the backend.

``model_path`` points to a unigram or BPE model file in any location Spark can read; see
``read_model``. Rows are processed independently, including duplicates, without a shuffle. Output
columns replace existing columns with the same name; all other columns are preserved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starassay.llm.arrays import list_array, lengths_to_offsets
from starassay.llm.tasks import Columns, add_text_derived_columns, prepare_workers
from starassay.llm.tokens.codec import shared_codec


def encode_texts(
    docs: DataFrame, model_path: str | None = None, threads: int = 2
) -> DataFrame:
    """Encode each full text, adding ``token_ids``, ``n_tokens`` and two validation columns.

    ``parity`` is true if the sentencepiece library produces the same ids from the original text,
    which also validates normalization and segmentation. ``round_trip`` is true if the ids decode
    to exactly the original text. It is false only where the model itself is lossy: normalization,
    out-of-vocabulary characters, or a literal space marker being treated as a space.

    Null texts are treated as empty and produce no ids. Empty input returns no rows. Control piece
    names such as ``<s>`` are encoded as plain text.
    """
    codec = shared_codec(docs.sparkSession, model_path, threads)

    def encode(texts: pa.Array) -> Columns:
        ids, offsets = encoded = codec.value.encode(texts)
        return {
            "token_ids": list_array(ids, offsets),
            "n_tokens": np.diff(offsets),
            "parity": codec.value.parity(texts, encoded),
            "round_trip": pc.equal(
                codec.value.decode(ids, offsets).cast(texts.type), texts
            ),
        }

    schema = "token_ids array<int>, n_tokens long, parity boolean, round_trip boolean"
    return add_text_derived_columns(docs, encode, schema)


def decode_ids(rows: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column.

    Null lists are treated as empty, and control pieces produce no output. Null and
    out-of-vocabulary ids map to the unknown piece. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    codec = shared_codec(rows.sparkSession, model_path)
    prepare_workers(rows.sparkSession)

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        return codec.value.decode(
            token_ids.flatten().fill_null(-1).to_numpy(), offsets
        ).cast("string")

    return rows.withColumn("text", decode("token_ids"))
