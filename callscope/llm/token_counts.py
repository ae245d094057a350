"""Count the tokens a tokenizer file would produce for each text, without keeping token ids.

A text is cut before every single space that stands between two non-space characters.  No
token of a byte-level tokenizer crosses such a cut, so the count of a text is the sum over
its distinct pre-tokens of frequency times pieces.  Prose repeats its pre-tokens, so each
worker asks the tokenizer about a pre-token once and looks it up afterwards.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from callscope.llm.common import read_documents

CUT = re.compile(r"(?<=\S) (?=\S)")
# Remembered pre-tokens per worker; beyond it the memory starts afresh, counts stay exact.
REMEMBERED = 1_200_000

_pieces: dict[str, dict[str, int]] = {}


def pre_tokens(text: str) -> list[str]:
    """Pieces that concatenate to the text; all but the first start with the space of their cut."""
    first, *rest = CUT.split(text)
    return [first, *[" " + x for x in rest]] if text else []


def token_counter(definition: str, name: str):
    """A column function counting tokens by the tokenizer whose JSON definition is given.

    ``name`` keys the remembered pre-tokens, which outlive a task in a reused worker.
    """

    @F.pandas_udf(LongType())
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pieces = _pieces.setdefault(name, {})
        for texts in batches:
            totals = []
            for start in range(0, len(texts), 500):
                found = [Counter(pre_tokens(t)) if t else {} for t in texts.iloc[start:start + 500]]
                new = [x for x in set().union(*found) if x not in pieces]
                if len(pieces) + len(new) > REMEMBERED:
                    pieces.clear()
                    new = list(set().union(*found))
                for i in range(0, len(new), 20_000):
                    part = new[i:i + 20_000]
                    encoded = tokenizer.encode_batch_fast(part, add_special_tokens=False)
                    pieces.update(zip(part, map(len, encoded)))
                totals += [sum(n * pieces[x] for x, n in f.items()) for f in found]
            yield pd.Series(totals, dtype="int64")

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text",
                 out: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text; NULL and empty texts have none.

    Special strings inside a text count as the tokenizer's own default has it; no begin, end
    or other special tokens are added and nothing is truncated.  Repeated rows are counted
    each; other columns pass through untouched.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    counter = token_counter(definition, os.path.abspath(tokenizer_file))
    return docs.withColumn(out, counter(F.coalesce(F.col(text), F.lit(""))))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_documents(spark, folder).select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, path)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
