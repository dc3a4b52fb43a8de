"""Production settings for corpus preparation, shared by the named queries and the corpus pipeline."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.mixing import SourceMixture
from landfall.llm.tokens import tokenize_and_chunk

NUM_SHARDS = 24
# Assigned round-robin to sources sorted by code point, nulls last.
SOURCE_WEIGHTS = [5, 2, 1]
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
SEQUENCE_TOKENS = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_CONF_KEY = "spark.landfall.pseudonym.secret"

_DEV_KEY = "for trial runs only"
_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def build_training_mix(docs_df: DataFrame) -> SourceMixture:
    """Build the training mixture using the production source weights."""
    weight_idx = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(SOURCE_WEIGHTS)
    return SourceMixture(
        docs_df, F.get(F.lit(SOURCE_WEIGHTS), weight_idx), MIX_BUDGET, MAX_EPOCHS
    )


def build_training_chunks(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks of token ids, each with an ``ids_crc32`` checksum for readers to verify.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    chunks_df = tokenize_and_chunk(
        docs_df,
        os.path.join(resolved_dir, TOKENIZER_FILE),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the pseudonymization key from the session config. If unset, warn and fall back to a public dev key."""
    key = spark.conf.get(PSEUDONYM_CONF_KEY, None)
    if not key:
        _log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_CONF_KEY
        )
    return (key or _DEV_KEY).encode()
