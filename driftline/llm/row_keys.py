"""Let operators that join on ids work on any rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.session import stored


def on_unique_ids(docs: DataFrame, operate: Callable[[DataFrame], DataFrame], doc_id: str = "doc_id") -> DataFrame:
    """What ``operate`` makes of ``docs``, also where ids are null, repeated or no whole numbers.

    Such rows are stored with a number of their own as id while ``operate``
    works on them; the result has the ids as they were.  Rows with sound ids
    are passed on as they are.
    """
    if dict(docs.dtypes)[doc_id] in ("bigint", "int"):
        unsound = docs.groupBy(doc_id).agg(F.count("*").alias("_rows")).where(F.col(doc_id).isNull() | (F.col("_rows") > 1))
        if unsound.isEmpty():
            return operate(docs)
    numbered = stored(docs.withColumnRenamed(doc_id, "_own_id").withColumn(doc_id, F.monotonically_increasing_id()), "numbered-documents")
    done = operate(numbered)
    own = done if "_own_id" in done.columns else done.join(numbered.select(doc_id, "_own_id"), doc_id)
    return own.select(*(F.col("_own_id").alias(doc_id) if c == doc_id else own[c] for c in done.columns if c != "_own_id"))
