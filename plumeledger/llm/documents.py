"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as bigint, a non-null ``text``, and any ``extra_cols``."""
    return docs_df.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def document_key() -> Column:
    """Return a join key that distinguishes documents even when their IDs are null or duplicated.

    Both fields are nullable, matching the schema of a key read back from Parquet. Joining the two therefore
    needs no cast, and the join can share its shuffle with a ``groupBy`` on the key.
    """
    text_hash = F.when(text_or_empty() != "", F.xxhash64(text_or_empty()))
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_hash.alias("text_hash")
    )


def is_held_out() -> Column:
    """Return true for null IDs and for the deterministic 25% of IDs held out from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))


def with_text(docs_df: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and, if the ``n_chars`` column exists, recompute it for rows whose text changed."""
    if "n_chars" not in docs_df.columns:
        return docs_df.withColumn("text", text)
    n_chars = F.when(text.eqNullSafe(F.col("text")), F.col("n_chars")).otherwise(
        F.length(text)
    )
    return docs_df.withColumns({"text": text, "n_chars": n_chars})


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
