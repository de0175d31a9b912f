"""Token counts by section, from one encoding of the whole document.

Encoding sections one by one changes tokens at their edges.  Here a document is
encoded once; every token's span of bytes is then joined to the sections' intervals.
A token that crosses a boundary belongs to the section in which it starts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.text import whole
from txnrisk.llm.tokenizers import BytePairs
from txnrisk.session import table

VOCABULARY = "byte_bpe_50k.tiktoken"
COUNTS = "doc_id long, section int, n_chars long, n_tokens long"


def count_section_tokens(docs: DataFrame, tokenizer: BytePairs) -> DataFrame:
    """Tokens of each section of ``docs`` (doc_id, text, sizes).

    ``sizes`` holds the code points of each section in their order in the text.
    Returns doc_id, section (from 0), n_chars and n_tokens, a row for each section.
    The counts of a document add up to its tokens if its sections cover the text.
    Null and empty texts and empty sections have no tokens; without sections there
    is no row.
    """
    lengths = np.array([len(token) for token in tokenizer.tokens()])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, section, chars, tokens = [], [], [], []
            for row, (text, sizes) in enumerate(zip(batch.column("text"), batch.column("sizes"))):
                text, sizes = text.as_py() or "", np.array(sizes.as_py() or [], np.int64)
                ends = np.cumsum(sizes)
                data = np.frombuffer(text.encode(), np.uint8)
                at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # byte of each code point
                token_bytes = lengths[tokenizer.encode(text)]
                starts = np.cumsum(token_bytes) - token_bytes
                before = np.searchsorted(starts, at[np.minimum(ends, len(at) - 1)])
                doc.append(np.full(len(ends), row))
                section.append(np.arange(len(ends), dtype=np.int32))
                chars.append(sizes)
                tokens.append(np.diff(before, prepend=0))
            if doc:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(np.concatenate(doc))).cast(pa.int64()),
                     *[pa.array(np.concatenate(x)) for x in (section, chars, tokens)]],
                    names=["doc_id", "section", "n_chars", "n_tokens"])

    return docs.select("doc_id", "text", "sizes").mapInArrow(count, COUNTS)


def with_lines(docs: DataFrame) -> DataFrame:
    """Add ``sizes`` for sections that are the lines of ``text``, each with its line feed."""
    docs = docs.withColumn("_lines", F.split(whole("text"), "\n"))
    size = lambda line, i: F.char_length(line) + (i + 1 < F.size("_lines")).cast("int")
    return docs.withColumn("sizes", F.transform("_lines", size)).drop("_lines")


def line_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every line of every document, by the vocabulary file (default: in ``TOKENIZER_DIR``)."""
    tokenizer = BytePairs(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return count_section_tokens(with_lines(table(spark, data_dir, "documents")), tokenizer)
