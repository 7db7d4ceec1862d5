"""An unpruned trigram language model over a full corpus, stored as a sharded Elias-Fano trie.

The model uses hierarchical Dirichlet smoothing (MacKay and Peto, 1995): each context's counts are smoothed with a
prior based on the next shorter context, down to add-one unigrams. The trie is keyed by the predicted word followed
by its history. Each node stores one quantized value: its smoothed log probability, minus the back-off weights of its
own context, plus those of the next token's context (Heafield, Koehn and Lavie, EMNLP 2012). These values sum to a
text's log probability, and each token needs only its longest match, which is stored in a single shard. Scoring
therefore shuffles trigrams to their shards and sums the results, so no task holds more than one shard at a time.
"""

import json
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lootline.llm.arrays import (
    hash_to_bucket,
    hash_rows,
    lengths_to_offsets,
    find_run_starts,
    argsort_rows,
)
from lootline.llm.corpus import compute_corpus_size, deduplicate_texts_by_id
from lootline.llm.execution import (
    Batches,
    map_batches,
    materialize,
    rebatch_by_text_size,
)
from lootline.llm.ngram_counts import (
    BOUNDARY_ID,
    CommonWords,
    select_common_words,
    assign_shard,
    count_trigrams,
    count_words,
)
from lootline.llm.ngram_trie import (
    Trie,
    encode_trie,
    mmap_arrays,
    find_nodes_by_level,
    save_arrays,
)
from lootline.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    block_bytes,
    bucket_count,
    repartition_by_bucket,
    unpack_in_chunks,
    iter_packed_blocks,
    pack_by_bucket,
    summed,
)
from lootline.operators.balance import ensure_parallelism
from lootline.operators.lineage import delete_materialised
from lootline.storage import Storage

# Maximum number of words whose counts are broadcast to every task.
MAX_COMMON_WORDS = 1 << 20
# Token log10 probabilities are rounded to the nearest multiple of this step.
QUANTIZATION_STEP = 1 / 32

# Base scores are summed as integer multiples of this step, so the result is independent of summation order.
_BASE_QUANTIZATION_STEP = 2.0**-32
_QUERIES_PER_LOAD = 1 << 20
_QUERIES_PER_SEARCH = 1 << 15
_SCORE_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_steps", "steps"]


def bigram_prior(count: np.ndarray) -> np.ndarray:
    """Return the prior weight for a context word's count. It grows like the number of distinct successors (Heaps' law)."""
    return 8 * (count + 1.0) ** 0.7


def trigram_prior(count: np.ndarray) -> np.ndarray:
    """Return the prior weight for a two-word context, given the count of its second word."""
    return 8 * (count + 1.0) ** 0.35


def _compute_node_values(
    unigram_denominator: int,
    word_id: np.ndarray,
    word_count: np.ndarray,
    previous_count: np.ndarray | int = 0,
    bigram_count: np.ndarray | int = 0,
    trigram_count: np.ndarray | int = 0,
) -> np.ndarray:
    """Compute quantized node values from the word, previous-word, bigram and trigram counts."""
    prior = bigram_prior(previous_count)
    trigram_term = (
        trigram_count * (previous_count + prior) / trigram_prior(previous_count)
    )
    probability = (word_count + 1) / unigram_denominator + (
        bigram_count + trigram_term
    ) / prior
    # The end-of-text token carries the back-off weight of the text's initial context.
    next_context_count = np.where(word_id == BOUNDARY_ID, word_count, bigram_count)
    backoff = (
        1
        / (1 + word_count / bigram_prior(word_count))
        / (1 + next_context_count / trigram_prior(word_count))
    )
    return np.rint(np.log10(probability * backoff) / QUANTIZATION_STEP).astype(np.int64)


def _encode_shard(
    columns: list[np.ndarray], common_words: CommonWords, unigram_denominator: int
) -> dict[str, np.ndarray]:
    order = argsort_rows(*columns[:3])
    for index, column in enumerate(columns):
        columns[index] = column[order]
    *path, trigram_count, rare_previous_count = columns
    levels = find_nodes_by_level(path)

    def sum_over_runs(starts: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.add.reduceat(trigram_count, starts),
            np.diff(starts, append=len(trigram_count)),
        )

    word_count = np.maximum(sum_over_runs(levels[0]), common_words.counts_of(path[0]))
    stats = [
        path[0],
        word_count,
        rare_previous_count + common_words.counts_of(path[1]),
        sum_over_runs(levels[1]),
        trigram_count,
    ]
    values = [
        _compute_node_values(
            unigram_denominator, *(stat[starts] for stat in stats[:num_stats])
        )
        for starts, num_stats in zip(levels, (2, 4, 5), strict=True)
    ]
    return encode_trie(path, values, word_count[levels[0]])


def _score_trigrams(
    trie: Trie | None,
    queries: list[np.ndarray],
    common_words: CommonWords,
    unigram_denominator: int,
) -> list[np.ndarray]:
    """Score trigrams against one shard and return the partial ``_SCORE_COLUMNS`` totals per document."""
    doc_ids, *path = queries
    steps, counts = np.zeros((2, len(doc_ids)), np.int64)
    if trie:
        for rows in np.array_split(
            argsort_rows(*path[:2]), len(doc_ids) // _QUERIES_PER_SEARCH + 1
        ):
            steps[rows], counts[rows] = trie.longest_matches(
                [word_ids.take(rows) for word_ids in path]
            )
    unmatched = np.flatnonzero(counts == 0)
    counts[unmatched] = common_words.counts_of(path[0][unmatched])
    steps[unmatched] = _compute_node_values(
        unigram_denominator, path[0][unmatched], counts[unmatched]
    )
    base_steps = np.rint(np.log10(counts + 1) / _BASE_QUANTIZATION_STEP).astype(
        np.int64
    )
    doc_starts = find_run_starts(doc_ids)
    sums = (
        np.add.reduceat(values, doc_starts)
        for values in (np.sign(counts), base_steps, steps)
    )
    return [doc_ids[doc_starts], np.diff(doc_starts, append=len(doc_ids)), *sums]


class LanguageModel:
    """A trained model, stored in a folder that both Spark and PyArrow can access from every executor.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end-of-text token appended. Words are identified
    by 61-bit hashes. Document ids come from :func:`deduplicate_texts_by_id`, so duplicate rows count once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        storage = Storage(spark)
        self._folder = storage.qualified(folder)
        metadata = json.loads(storage.read_text(f"{self._folder}/model.json"))
        self.tokens = metadata["tokens"]
        self.types = metadata["types"]
        self._shard_tokens = np.array(metadata["shard_tokens"])

    @classmethod
    def train(
        cls, docs: DataFrame, folder: str, max_common_words: int = MAX_COMMON_WORDS
    ) -> "LanguageModel":
        """Train on all tokens in ``docs`` and save to a new folder. An empty corpus gives every text probability 1."""
        spark = docs.sparkSession
        storage = Storage(docs.sparkSession)
        folder = storage.qualified(folder)
        texts = deduplicate_texts_by_id(docs)
        num_docs, text_bytes = compute_corpus_size(texts)
        texts, num_shards = ensure_parallelism(texts, ["doc_id"]).select(
            "text"
        ), bucket_count(texts, text_bytes)

        word_counts = count_words(texts, num_shards)
        num_word_types, num_word_tokens = word_counts.agg(
            F.count("*"), F.sum("count")
        ).first()
        num_tokens = (num_word_tokens or 0) + num_docs
        num_types = num_word_types + bool(num_docs)
        common_words = select_common_words(word_counts, num_docs, max_common_words)
        common_words_bc = spark.sparkContext.broadcast(common_words)
        delete_materialised(word_counts)

        def build_shards(batches: Batches) -> Batches:
            for columns in unpack_in_chunks(iter_packed_blocks(batches)):
                shard = assign_shard(columns[0][:1], columns[1][:1], num_shards)
                save_arrays(
                    _encode_shard(
                        columns, common_words_bc.value, num_tokens + num_types + 1
                    ),
                    _get_trie_path(folder, shard[0]),
                )
                yield pa.record_batch({"shard": shard, "tokens": [columns[3].sum()]})

        shard_stats = map_batches(
            count_trigrams(texts, common_words_bc, num_shards),
            build_shards,
            "shard long, tokens long",
        )
        shard_sizes = materialize(shard_stats, "shard_sizes").toArrow()
        common_words_bc.unpersist()
        shard_tokens = np.zeros(num_shards, np.int64)
        shard_tokens[shard_sizes["shard"].to_numpy()] = shard_sizes["tokens"].to_numpy()
        metadata = {
            "tokens": num_tokens,
            "types": num_types,
            "shard_tokens": shard_tokens.tolist(),
        }
        save_arrays(common_words._asdict(), f"{folder}/common_words.arrow")
        storage.create_text(f"{folder}/model.json", json.dumps(metadata))
        return cls(spark, folder)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each ``doc_id``.

        ``n_known`` counts in-vocabulary tokens. ``score`` is the text's log10 probability, and ``base_score`` is the
        same under add-one unigrams alone. All out-of-vocabulary words count as one outcome. A null or blank text is
        scored as a single end-of-text token.
        """
        spark = docs.sparkSession
        folder = self._folder
        shard_tokens = self._shard_tokens
        texts = deduplicate_texts_by_id(docs)
        unigram_denominator = self.tokens + self.types + 1
        block_size = block_bytes(spark)
        num_shards = len(shard_tokens)
        num_buckets = bucket_count(texts, compute_corpus_size(texts)[1])
        common_words_bc = spark.sparkContext.broadcast(
            CommonWords(**mmap_arrays(f"{folder}/common_words.arrow"))
        )
        # Any number of tasks can memory-map the same shard, so allocate tasks in proportion to its token count.
        tasks_per_shard = np.maximum(
            np.rint(num_buckets * (shard_tokens / max(self.tokens, 1))).astype(
                np.int64
            ),
            1,
        )
        task_offsets = lengths_to_offsets(tasks_per_shard)

        def build_queries(batches: Batches) -> Batches:
            for batch in rebatch_by_text_size(batches, block_size):
                lengths, path = common_words_bc.value.trigrams(batch["text"])
                doc_ids = batch["doc_id"].to_numpy()
                shard = assign_shard(*path[:2], num_shards)
                salts = (
                    np.repeat(hash_to_bucket(hash_rows(doc_ids), num_buckets), lengths)
                    * tasks_per_shard[shard]
                    // num_buckets
                )
                yield pack_by_bucket(
                    task_offsets[shard] + salts, np.repeat(doc_ids, lengths), *path
                )

        def score_queries(batches: Batches) -> Batches:
            for queries in unpack_in_chunks(
                iter_packed_blocks(batches), _QUERIES_PER_LOAD
            ):
                (shard,) = assign_shard(queries[1][:1], queries[2][:1], num_shards)
                trie = (
                    Trie(mmap_arrays(_get_trie_path(folder, shard)))
                    if shard_tokens[shard]
                    else None
                )
                totals = _score_trigrams(
                    trie, queries, common_words_bc.value, unigram_denominator
                )
                yield pack_by_bucket(
                    hash_to_bucket(hash_rows(totals[0]), num_buckets), *totals
                )

        def aggregate_scores(batches: Batches) -> Batches:
            if totals := summed(iter_packed_blocks(batches), keys=1):
                yield pa.record_batch(totals, names=_SCORE_COLUMNS)

        queries = repartition_by_bucket(
            map_batches(
                ensure_parallelism(texts, ["doc_id"]),
                build_queries,
                PACKED_BLOCK_SCHEMA,
            ),
            int(task_offsets[-1]),
        )
        partial_scores = repartition_by_bucket(
            map_batches(queries, score_queries, PACKED_BLOCK_SCHEMA), num_buckets
        )
        totals = map_batches(
            partial_scores,
            aggregate_scores,
            ", ".join(f"{name} long" for name in _SCORE_COLUMNS),
        )
        return totals.select(
            "doc_id",
            "n_tokens",
            "n_known",
            (
                col("base_steps") * _BASE_QUANTIZATION_STEP
                - col("n_tokens") * math.log10(unigram_denominator)
            ).alias("base_score"),
            (col("steps") * QUANTIZATION_STEP).alias("score"),
            F.pow(10.0, -col("steps") * QUANTIZATION_STEP / col("n_tokens")).alias(
                "perplexity"
            ),
        )


def _get_trie_path(folder: str, shard: int) -> str:
    return f"{folder}/tries/{shard:06d}.arrow"
