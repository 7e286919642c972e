"""Cross-tokenizer alignment over a corpus, for transferring labels or logits between vocabularies.

Each text is split into groups wherever tokens from tokenizers A and B end at the same byte offset. Within a group,
every A token is linked to every B token. The count of an ID pair is the number of documents in which it is linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, is_valid_utf8, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.pair_counts import FAN_IN, RUN_SCHEMA, PairCounts, build_spill_runs
from tillwise.llm.texts import TextChunk, documents, map_chunks
from tillwise.llm.token_groups import COUNT_COLUMNS, Vocabularies, aligner_for
from tillwise.plans.staging import stage

SPILL_BYTES = 1 << 21

_DOCUMENT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("place", "doc_id", *COUNT_COLUMNS), pa.int64()),
        "groups": pa.string(),
    }
)
# A combined schema lets one pass over the texts emit both a spill's document rows and its run rows.
_SPILL_SCHEMA = pa.schema([("spill", pa.int64()), *_DOCUMENT_SCHEMA, *RUN_SCHEMA])


class Alignment(NamedTuple):
    """Result of `align_tokenizers`.

    `documents` has columns (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups). `groups` lists each
    group's token IDs as `a1,a2|b1;a3|b2,b3`. `count_sum` is the sum of the pair counts of the document's links, and
    `n_best` is the number of links with the highest count for their A ID, including ties.

    `pairs` is the translation table: (a_id, b_id, documents, is_best) for every linked ID pair.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame,
    vocabularies: Vocabularies,
    *,
    keep_of_groups: Callable[[Column], Column] = lambda groups: groups,
    spill_bytes: int = SPILL_BYTES,
    fan_in: int = FAN_IN,
) -> Alignment:
    """Encode each text once per tokenizer, with a prefix space and no special tokens, and align the tokens.

    Special token strings are treated as plain text. A text gets no tokens, zero counts and empty `groups` if it is
    null, empty or invalid UTF-8, or if it does not round-trip through both tokenizers, as when it contains U+2581.
    Duplicate rows are preserved and count as separate documents.

    `groups` is about four times the size of its text and is materialized while pairs are counted, so `keep_of_groups`
    can shrink it first, for example to a digest. `spill_bytes` is the text size per spill and `fan_in` the number of
    runs per merge; both only bound memory use and do not affect the result.
    """
    broadcast_vocabularies = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def align_chunks(chunks: Iterator[TextChunk]) -> Iterator[pa.RecordBatch]:
        for spill_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
            columns, *links = aligner_for(broadcast_vocabularies.value).align(chunk)
            doc_stats = {
                "place": np.arange(len(chunk)),
                "doc_id": chunk["doc_id"],
                **columns,
            }
            yield _to_spill_batch(spill_id, pa.record_batch(doc_stats))
            yield _to_spill_batch(spill_id, build_spill_runs(*links, len(chunk)))

    text = col("text")
    prefixed_text = when(
        (text != "") & is_valid_utf8(text), concat(lit(" "), text)
    ).otherwise("")
    spills_df = map_chunks(
        documents(docs).withColumn("text", prefixed_text),
        align_chunks,
        from_arrow_schema(_SPILL_SCHEMA),
        spill_bytes,
    )
    spills_df = stage(
        spills_df.withColumn("groups", keep_of_groups(col("groups"))), "spills"
    )

    pair_counts = PairCounts(spills_df.filter(col("radix").isNotNull()), fan_in)
    doc_stats_df = spills_df.filter(col("place").isNotNull()).select(
        "spill", *_DOCUMENT_SCHEMA.names
    )
    sum_columns = ["n_links", "n_best", "count_sum"]
    aligned_df = doc_stats_df.join(
        pair_counts.contributions.hint("merge"), ["spill", "place"], "left"
    ).fillna(0, sum_columns)
    pairs_df = pair_counts.pairs.withColumnsRenamed(
        {"left_id": "a_id", "right_id": "b_id"}
    )
    return Alignment(
        aligned_df.select("doc_id", *COUNT_COLUMNS, *sum_columns, "groups"), pairs_df
    )


def _to_spill_batch(spill_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    columns = {field.name: pa.nulls(len(batch), field.type) for field in _SPILL_SCHEMA}
    columns |= {
        "spill": np.full(len(batch), spill_id),
        **dict(zip(batch.column_names, batch.columns, strict=True)),
    }
    return pa.record_batch(columns, schema=_SPILL_SCHEMA)
