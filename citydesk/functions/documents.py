"""Parsing of whole documents in a string column when no built-in Spark function applies."""

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Keep batches small: a parsed result uses many times the memory of its source document.
_DOCUMENTS_PER_BATCH = 32


def map_documents(
    text: Column, parse: Callable[[str], object], result_type: DataType | str
) -> Column:
    """Apply ``parse`` to each document in an Arrow UDF, treating null as an empty string.

    Results are streamed back to Spark, so a worker never buffers them for a whole input batch.
    """
    spark_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    arrow_type = to_arrow_type(spark_type)

    def read_documents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for documents in batches:
            results = (parse(document.as_py() or "") for document in documents)
            for result_batch in batched(results, _DOCUMENTS_PER_BATCH):
                yield pa.array(result_batch, arrow_type)

    return F.arrow_udf(read_documents, spark_type)(text)
