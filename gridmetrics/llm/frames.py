"""DataFrame helpers for building row keys and passing input columns through an operator unchanged."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ids may be null or duplicated, so rows use a composite key: the id plus a hash of id and text.
ROW_KEY = ["id_key", "row_hash"]


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def id_key() -> Column:
    """Return ``doc_id`` as a null-safe join key, mapping null to 0."""
    return F.coalesce(document_id(), F.lit(0)).alias("id_key")


def row_hash() -> Column:
    """Hash the id and text to distinguish rows with the same id but different text."""
    return F.xxhash64(document_id(), text_bytes()).alias("row_hash")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *output_cols: str) -> DataFrame:
    """Select the packed columns followed by ``output_cols``, which replace packed columns of the same name."""
    replaced_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() in output_cols
    ]
    if replaced_cols:
        df = df.withColumn("row", F.col("row").dropFields(*replaced_cols))
    return df.select("row.*", *output_cols)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key. Spark prunes the other rows map-side before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows marked as kept in ``decisions`` (``doc_id``, ``row_hash``, ``kept``).

    All input columns are preserved. Rows with the same id and text are deduplicated.
    """
    tiebreaker = F.col("row").dropFields("text").cast("string")
    distinct_docs = get_first_per_key(
        docs.select(pack_row(), id_key(), row_hash()), ROW_KEY, tiebreaker
    )
    kept_keys = decisions.filter("kept").select(id_key(), "row_hash")
    return unpack_row(distinct_docs.join(kept_keys.hint("merge"), ROW_KEY, "semi"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
