"""Score whole documents with a recurrent language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A to Z lower-cased, and an end token is appended to each text.
The network (`gru`) predicts a shortlist of the most frequent words individually. All other words map to one
shared symbol, whose probability is divided among them by smoothed count, so scores are properly normalized.

Counts for the full vocabulary stay in a DataFrame. Only a bounded head of frequent words is broadcast; tail
words are looked up with a join. Training runs for one epoch, split into rounds. In each round, every task trains
a copy of the network on its partition, and the parameters are averaged on the executors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from landfall.llm.batches import (
    sizes_to_offsets,
    iter_chunks,
    set_default_batch_size,
    sum_runs,
    broadcast_by_value,
)
from landfall.llm.columns import select_id_and_text
from landfall.llm.gru import END, GRUNetwork
from landfall.llm.totals import sum_partition_vectors
from landfall.llm.words import Words, split_words
from landfall.operators.joins import enrich, skew_safe_join
from landfall.runtime.scratch import materialize, workspace

SMOOTHING = 0.1

_MAX_HEAD_WORD_LENGTH = 64
_COUNTS_PER_FLUSH = 1_000_000
# Larger chunks batch more documents with the longest one, whose time steps must run sequentially.
_SCORING_CHUNK_BYTES = 8 << 20
# Short chunks use a smaller batch size so that they still produce about this many gradient updates.
_UPDATES_PER_CHUNK = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters."""

    network_words: int = 4_094
    broadcast_words: int = 250_000
    units: int = 16
    window: int = 16
    lanes: int = 512
    rounds: int = 3
    learning_rate: float = 0.15


@dataclass(frozen=True)
class _Vocabulary:
    """The most frequent `words` and their `counts`. The first `n_own` form the shortlist and have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    n_own: int

    def ranks(self, words: Words) -> np.ndarray:
        """Return each word's frequency rank, or the vocabulary size for out-of-vocabulary words."""
        return (
            pc.index_in(words.spellings, self.words)
            .fill_null(len(self.words))
            .to_numpy()[words.codes]
        )

    def symbols(self, ranks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode ranks as symbols: 0 is END, 1 is the shared symbol (the most frequent), then shortlist words by rank."""
        return np.insert(np.where(ranks < self.n_own, ranks + 2, 1), offsets[1:], END)

    def only_own(self) -> "_Vocabulary":
        return _Vocabulary(
            self.words.take(np.arange(self.n_own)),
            self.counts[: self.n_own],
            self.n_own,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `counts` holds each training `word` and its `count`. Token totals include the end token."""

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    vocabulary: _Vocabulary
    shared_mass: float
    network: GRUNetwork


def _count_words(texts: DataFrame) -> DataFrame:
    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = (
            pa.Table.from_batches(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns({"count_sum": "count"}).to_batches()

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for chunk in iter_chunks(batches):
            words = split_words(chunk["text"])
            distinct_words = words.spellings.cast(pa.binary())
            partial_counts.append(
                pa.record_batch(
                    {"word": distinct_words, "count": np.bincount(words.codes)}
                )
            )
            if sum(map(len, partial_counts)) >= _COUNTS_PER_FLUSH:
                yield from merge_counts(partial_counts)
                partial_counts = []
        if partial_counts:
            yield from merge_counts(partial_counts)

    return (
        texts.mapInArrow(count_batches, "word binary, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _build_head_vocabulary(
    counts_df: DataFrame, bucket_sizes: dict[int, int], config: TrainingConfig
) -> _Vocabulary:
    # Filter out rare words first so that each partition does not contribute a full set of top-k candidates.
    buckets = sorted(bucket_sizes, reverse=True)
    reaches_limit = (
        np.cumsum([bucket_sizes[bucket] for bucket in buckets])
        >= config.broadcast_words
    )
    min_count = 2 ** buckets[reaches_limit.argmax()] if reaches_limit.any() else 0
    frequent_df = counts_df.filter(
        (col("count") >= min_count) & (octet_length("word") <= _MAX_HEAD_WORD_LENGTH)
    )
    head = materialize(
        frequent_df.orderBy(desc("count"), "word").limit(config.broadcast_words)
    ).toArrow()
    head = head.sort_by([("count", "descending"), ("word", "ascending")])
    words = head["word"].cast(pa.large_binary()).combine_chunks()
    return _Vocabulary(
        words, head["count"].to_numpy(), min(len(head), config.network_words)
    )


def _train_round(
    texts: DataFrame,
    vocabulary: _Vocabulary,
    network: GRUNetwork,
    grad_sq_sums: np.ndarray,
    config: TrainingConfig,
) -> None:
    """Train on each partition, then set the weights and Adagrad accumulators to their token-weighted means in place."""
    broadcast_state = broadcast_by_value(
        texts.sparkSession, (vocabulary, network, grad_sq_sums)
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        local_vocabulary, local_network, local_sq_sums = broadcast_state.value
        params = local_network.values.copy()
        local_sq_sums = local_sq_sums.copy()
        n_tokens = 0
        for chunk in iter_chunks(batches):
            words = split_words(chunk["text"])
            symbols = local_vocabulary.symbols(
                local_vocabulary.ranks(words), words.bounds
            )
            n_tokens += len(symbols)
            batch_size = min(
                config.lanes,
                math.ceil(len(symbols) / (_UPDATES_PER_CHUNK * config.window)),
            )
            for grad in local_network.gradients(
                params, symbols, batch_size, config.window
            ):
                local_sq_sums += grad * grad
                params -= config.learning_rate * grad / np.sqrt(local_sq_sums)
        return (
            np.concatenate([params, local_sq_sums, np.ones(1, np.float32)]) * n_tokens
        )

    weighted_sum = sum_partition_vectors(
        texts, train_partition, 2 * len(grad_sq_sums) + 1, np.float32
    )
    if weighted_sum[-1]:
        network.values[:], grad_sq_sums[:] = np.split(
            weighted_sum[:-1] / weighted_sum[-1], 2
        )


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count words and train the network on `docs`. Duplicates are included, and a null text is just an end token.

    If `docs` is empty, the model assigns the same probability to the end token and every word.
    """
    set_default_batch_size(docs.sparkSession)
    texts = docs.select("text")
    counts_df = materialize(_count_words(texts))
    histogram = (
        counts_df.groupBy(floor(log2("count")))
        .agg(count("*"), F.sum("count"))
        .collect()
    )
    vocabulary = _build_head_vocabulary(
        counts_df, {bucket: size for bucket, size, _ in histogram}, config
    )
    n_texts = texts.count()
    vocab_size = sum(row[1] for row in histogram)
    n_words = sum(row[2] for row in histogram)

    shortlist = vocabulary.only_own()
    shared_mass = (
        n_words
        - int(shortlist.counts.sum())
        + SMOOTHING * (vocab_size - shortlist.n_own + 1)
    )
    network = GRUNetwork(
        np.concatenate(
            [[n_texts + SMOOTHING, shared_mass], shortlist.counts + SMOOTHING]
        ),
        config.units,
    )
    grad_sq_sums = np.ones_like(network.values)
    for round_idx in range(config.rounds):
        round_texts = texts.filter(
            pmod(xxhash64("text"), lit(config.rounds)) == round_idx
        )
        _train_round(round_texts, shortlist, network, grad_sq_sums, config)
    n_distinct = vocab_size + bool(n_texts)
    return LanguageModel(
        counts_df,
        n_texts,
        n_words + n_texts,
        n_distinct,
        vocabulary,
        shared_mass,
        network,
    )


def _compute_partial_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each row's partial scores from the broadcast model, collecting words outside the head in `tail`.

    Tail words are treated as unseen at this stage. `own_logs` and `shared_logs` sum the log10 smoothed counts
    of the words inside and outside the shortlist, respectively.
    """
    set_default_batch_size(docs.sparkSession)
    broadcast_model = broadcast_by_value(
        docs.sparkSession, (model.vocabulary, model.network)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, network = broadcast_model.value
        log_counts = np.log10(np.append(vocabulary.counts, 0) + SMOOTHING)
        in_shortlist = np.arange(len(log_counts)) < vocabulary.n_own
        for chunk in iter_chunks(batches, limit=_SCORING_CHUNK_BYTES):
            words = split_words(chunk["text"])
            ranks = vocabulary.ranks(words)
            in_tail = ranks == len(vocabulary.words)
            tail_words = words.spellings.take(words.codes[in_tail]).cast(pa.binary())
            log_probs = network.log_likelihoods(
                vocabulary.symbols(ranks, words.bounds),
                sizes_to_offsets(words.counts + 1),
            )
            columns = {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_head": sum_runs(~in_tail, words.bounds),
                "network_log": log_probs / math.log(10),
                "own_logs": sum_runs((log_counts * in_shortlist)[ranks], words.bounds),
                "shared_logs": sum_runs(
                    (log_counts * ~in_shortlist)[ranks], words.bounds
                ),
                "n_shared": sum_runs(~in_shortlist[ranks], words.bounds),
                "tail": pa.ListArray.from_arrays(
                    sizes_to_offsets(sum_runs(in_tail, words.bounds)), tail_words
                ),
            }
            yield pa.record_batch(columns)

    schema = """doc_id bigint, n_words bigint, n_head bigint, network_log double, own_logs double,
        shared_logs double, n_shared bigint, tail array<binary>"""
    return select_id_and_text(docs).mapInArrow(score_partition, schema)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for every row.

    `score` is the log10 probability of the full, untruncated text, and `base_score` is the smoothed unigram
    baseline. `n_known` counts the tokens seen in training. A null or empty text is just the end token. Rows are
    scored independently, so null and duplicate ids are allowed.
    """
    with workspace(docs.sparkSession) as store:
        partial_df = store(
            _compute_partial_scores(docs, model).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        matched_df = skew_safe_join(
            partial_df.select("row", explode("tail").alias("word")),
            model.counts,
            ["word"],
        )
        tail_correction = F.sum(log10((col("count") + SMOOTHING) / SMOOTHING)).alias(
            "gain"
        )
        tail_stats_df = matched_df.groupBy("row").agg(
            count("*").alias("n_seen"), tail_correction
        )
        enriched_df = enrich(partial_df.drop("tail"), tail_stats_df, ["row"]).fillna(
            0, ["n_seen", "gain"]
        )

        n_tokens = col("n_words") + 1
        shared_logs = col("shared_logs") + col("gain")
        all_logs = col("own_logs") + shared_logs + math.log10(model.n_texts + SMOOTHING)
        score = (
            col("network_log")
            + shared_logs
            - col("n_shared") * math.log10(model.shared_mass)
        )
        scores_df = enriched_df.select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (col("n_head") + col("n_seen") + int(model.n_texts > 0)).alias("n_known"),
            (
                all_logs
                - n_tokens
                * math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / n_tokens).alias("perplexity"),
        )
        return materialize(scores_df)
