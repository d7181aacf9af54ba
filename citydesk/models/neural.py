"""Batch inference with a pretrained neural multi-label classifier exported to ONNX."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.functions.logits import threshold_logits
from citydesk.operators.sizing import repartition_if_small

# Maps token ids and an attention mask, both shaped (batch, tokens), to logits (batch, outputs).
Network = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Model files up to this size are broadcast. Install larger ones on the executors instead, and pass
# NeuralModel a function that loads them there.
MAX_MODEL_FILE_BYTES = 2**30

_TOO_LARGE_MESSAGE = "is missing or too large to broadcast; open it on the executors."


@dataclass(frozen=True)
class NeuralModel:
    """A network and its tokenizer, loaded once per task and run on batches of bounded size.

    Each text is scored as one sequence, without truncation. Texts are batched by exact token count,
    so no padding is needed and a row's logits do not depend on the other rows.
    """

    load_network: Callable[[], Network]
    load_tokenizer: Callable[[], object]
    batch_tokens: int = 16_384

    @classmethod
    def from_files(
        cls, spark: SparkSession, network_path: str, tokenizer_path: str
    ) -> Self:
        """Use a ``model.onnx`` and a ``tokenizer.json`` from any location that Spark can read."""
        contents = [
            _read_model_file(spark, path) for path in (network_path, tokenizer_path)
        ]
        return cls._broadcast(spark, *contents)

    @classmethod
    def from_table(cls, models: DataFrame) -> Self:
        """Load the model with the highest id from a (model_id, tokenizer, network) table."""
        size = F.greatest(F.octet_length("network"), F.octet_length("tokenizer"))
        latest = models.orderBy(F.desc("model_id")).limit(1)
        row = latest.filter(size <= MAX_MODEL_FILE_BYTES).first()
        if row is None:
            raise ValueError(f"The model {_TOO_LARGE_MESSAGE}")
        return cls._broadcast(
            models.sparkSession, bytes(row.network), row.tokenizer.encode()
        )

    @classmethod
    def _broadcast(cls, spark: SparkSession, network: bytes, tokenizer: bytes) -> Self:
        """Broadcast both files. Executors need ``onnxruntime`` and ``tokenizers`` to load them."""
        files = spark.sparkContext.broadcast(
            {"network": network, "tokenizer": tokenizer}
        )
        return cls(
            lambda: load_onnx_network(files.value["network"]),
            lambda: load_json_tokenizer(files.value["tokenizer"]),
        )

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``logits``, one per output. Null text is scored as an empty string."""

        def neural_logits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            network = self.load_network()
            tokenizer = self.load_tokenizer()
            tokenizer.no_padding()
            tokenizer.no_truncation()
            for texts in batches:
                token_ids = [
                    np.array(tokenizer.encode(t or "").ids, np.int64)
                    for t in texts.to_pylist()
                ]
                yield self._logits(token_ids, network)

        return repartition_if_small(df).withColumn(
            "logits", F.arrow_udf(neural_logits, "array<double>")(text_col)
        )

    def predict(self, df: DataFrame, text_col: str, threshold: float) -> DataFrame:
        """Add ``predicted_idx``, the sorted output indices with probability >= ``threshold``."""
        predicted_idx = threshold_logits(F.col("logits"), threshold)
        return (
            self.score(df, text_col)
            .withColumn("predicted_idx", predicted_idx)
            .drop("logits")
        )

    def _logits(self, token_ids: list[np.ndarray], network: Network) -> pa.Array:
        rows_by_length, logits = defaultdict(list), {}
        for row, ids in enumerate(token_ids):
            rows_by_length[len(ids)].append(row)
        for length, rows in rows_by_length.items():
            for batch in batched(rows, self.batch_tokens // (length + 1) + 1):
                ids = np.stack([token_ids[row] for row in batch])
                logits.update(zip(batch, network(ids, np.ones_like(ids)).astype(float)))
        return pa.array(
            [logits[row] for row in range(len(token_ids))], pa.list_(pa.float64())
        )


def load_onnx_network(model: bytes | str) -> Network:
    """Load an ONNX text classifier from bytes or a local path, using one thread per task."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        model, options, providers=["CPUExecutionProvider"]
    )
    input_names = [node.name for node in session.get_inputs()]

    def run(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        return session.run(None, {name: inputs[name] for name in input_names})[0]

    return run


def load_json_tokenizer(content: bytes):
    """The tokenizer that the content of a ``tokenizer.json`` describes."""
    from tokenizers import Tokenizer

    return Tokenizer.from_buffer(content)


def _read_model_file(spark: SparkSession, path: str) -> bytes:
    files = spark.read.format("binaryFile").load(path)
    row = (
        files.filter(F.col("length") <= MAX_MODEL_FILE_BYTES).select("content").first()
    )
    if row is None:
        raise ValueError(f"{path} {_TOO_LARGE_MESSAGE}")
    return bytes(row.content)
