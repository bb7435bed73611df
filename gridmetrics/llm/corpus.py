"""Read corpus tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


class Corpus:
    """Reader for the corpus tables in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    @property
    def documents(self) -> DataFrame:
        """Documents, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Binary (0 or 1) ``quality`` and ``toxic`` labels for a subset of documents, keyed by ``doc_id``."""
        return self._read("labels")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors, with columns ``vec_id`` and ``embedding``."""
        return self._read("embeddings")

    @property
    def pages(self) -> DataFrame:
        """Crawled pages, with columns ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{name}.parquet")
