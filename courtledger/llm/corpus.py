"""Loaders for the corpus tables and the default tokenizer."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from courtledger.llm.bpe import Tokenizer

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


@dataclass(frozen=True)
class Corpus:
    """Reader for the tables in ``folder``, each a ``NAME.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Corpus documents (doc_id, text, lang, source, n_chars)."""
        return self._table("documents")

    @property
    def labels(self) -> DataFrame:
        """Labels for some documents: doc_id, quality (1 = good, 0 = bad) and toxic (0 = clean)."""
        return self._table("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items (item_id, text) that must not appear in the training data."""
        return self._table("benchmark")

    @property
    def pages(self) -> DataFrame:
        """Raw web pages (page_id, url, html)."""
        return self._table("pages")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


def load_default_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
