"""Score documents with a hashed maximum-entropy language model trained on the corpus itself.

The model has two parts. Exact training token counts are kept in a distributed table. The `maxent`
weights have a fixed size and are trained by iterative parameter mixing (McDonald et al., 2010): in
each round, every document shard runs SGD from the same initial weights, and the updates are
averaged in a shuffle. Every training token is used once.

When several words share a slot, its probability is split in proportion to their smoothed counts,
with some mass reserved for unseen words. This gives a proper distribution over an open vocabulary.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    left,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from reelmarket.llm.arrays import to_list_array, lengths_to_offsets, run_offsets
from reelmarket.llm.documents import select_id_and_text
from reelmarket.llm.maxent import (
    BRANCHES,
    SLOTS,
    MaxEnt,
    branch_priors,
    assign_slots,
    tokenize,
)
from reelmarket.llm.tasks import (
    BATCH_BYTES,
    Columns,
    collect_as_arrow,
    map_batches,
    map_partitions,
    map_texts,
    store,
    text_chunks,
)
from reelmarket.llm.words import LOWERCASE_TABLE, Words, split_words

# Additive smoothing constant, applied to both seen and unseen tokens.
SMOOTHING = 0.1

# Maximum number of word counts to broadcast. Rarer words are looked up with a join. They cannot
# skew it, because each accounts for less than 1 / MAX_BROADCAST_WORDS of the tokens.
MAX_BROADCAST_WORDS = 1 << 20

# Target tokens per task in a training round, which keeps the updates small relative to the text.
SHARD_TOKENS = 2_600_000

# Longer words are never broadcast, which bounds the broadcast size in bytes as well as in rows.
_COMMON_BYTES = 32

# Record layout of one shard's update to one weight row.
UPDATE_DTYPE = np.dtype(
    [("row", np.int32), ("visits", np.int32), ("change", np.float16, BRANCHES)]
)
_UPDATE_BLOCKS = 4096

# ``unseen_score`` treats every token as unseen; ``lift`` is the adjustment for common word counts.
_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unseen_score double, lift double, "
    "rare_words array<string>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` is a ``(word, count)`` table; the empty word is the end token."""

    counts: DataFrame
    token_count: int
    type_count: int
    slot_masses: np.ndarray
    maxent: MaxEnt

    def score(
        self, docs: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

        ``score`` is the log10 probability of the text, and ``base_score`` is the smoothed unigram
        baseline. ``n_known`` counts the tokens seen in training. A null or blank text contains only
        the end token. Ids are passed through, including nulls and duplicates.
        """
        is_common = col("count") > self.token_count // max_broadcast_words
        common = collect_as_arrow(
            self.counts.filter(is_common & (octet_length("word") <= _COMMON_BYTES))
        )
        score_texts = partial(_score_texts, self.maxent, self.slot_masses, common)
        scored = map_texts(
            select_id_and_text(docs), score_texts, _PARTIAL_SCORES_SCHEMA, BATCH_BYTES
        )
        partial_scores = store(scored.withColumn("row", monotonically_increasing_id()))

        rare_word_scores = (
            partial_scores.select("row", explode("rare_words").alias("word"))
            .join(self.counts, "word")
            .groupBy("row")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(col("count") / SMOOTHING + 1)).alias("rare_lift"),
            )
        )
        total_mass = self.token_count + SMOOTHING * (self.type_count + 1)
        lift = col("lift") + coalesce("rare_lift", lit(0.0))
        return partial_scores.join(rare_word_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
            (col("n_tokens") * math.log10(SMOOTHING / total_mass) + lift).alias(
                "base_score"
            ),
            (col("unseen_score") + lift).alias("score"),
        )


def fit(docs: DataFrame, table_bits: int = 18, rounds: int = 4) -> LanguageModel:
    """Train on every row of ``docs``, including duplicates, with ``2**table_bits`` weight rows.

    For empty input, all tokens are unseen and all slots are equally likely. The result does not
    depend on how ``docs`` is partitioned.
    """
    if table_bits < 8 or rounds < 1:
        raise ValueError("Training takes at least 8 table bits and one round.")
    texts = select_id_and_text(docs)
    partial_counts = map_texts(
        texts.select("text"), _count_tokens, "word string, count long", BATCH_BYTES
    )
    counts = store(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))

    top_words = counts.orderBy(desc("count"), "word").limit(SLOTS // 2 - 1)
    frequent = np.unique(
        _as_tokens(
            collect_as_arrow(top_words.select(left("word", lit(8))))[0]
        ).sort_keys()
    )
    slot_counts = map_batches(
        counts, partial(_count_slots, frequent), "slot long, count long"
    )
    slot_totals = collect_as_arrow(
        slot_counts.groupBy("slot").agg(F.sum("count"), count("*"))
    )
    slots, token_counts, type_counts = (
        column.to_numpy() for column in slot_totals.columns
    )
    slot_masses = np.full(SLOTS, SMOOTHING)
    slot_masses[slots] += token_counts + SMOOTHING * type_counts

    weights = np.zeros((1 << table_bits, BRANCHES), np.float32)
    maxent = MaxEnt(frequent, branch_priors(slot_masses), weights)
    shard_count = max(1, math.ceil(token_counts.sum() / rounds / SHARD_TOKENS))
    doc_hash = xxhash64("doc_id", "text")
    shard_id = pmod(F.hash("draw"), shard_count)
    visit_counts = np.zeros(len(weights))
    for round_index in range(rounds):
        round_texts = texts.select("text", doc_hash.alias("draw")).filter(
            pmod("draw", rounds) == round_index
        )
        shards = round_texts.repartitionById(
            shard_count, shard_id
        ).sortWithinPartitions("draw")
        maxent, visit_counts = _train_round(maxent, visit_counts, shards)
    return LanguageModel(
        counts, int(token_counts.sum()), int(type_counts.sum()), slot_masses, maxent
    )


def average_updates(
    table_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Average the packed ``updates`` for each weight row, weighted by visit count.

    The number of shards grows with the corpus, so updates are aggregated incrementally. A task
    holds one batch and one table of running sums in memory, never all updates for a row.
    """
    delta_sums = np.zeros((table_rows, BRANCHES))
    visit_counts, shard_counts = np.zeros((2, table_rows))
    for updates in map(_read_updates, batches):
        updates = updates[np.argsort(updates["row"])]
        offsets = run_offsets(updates["row"])
        starts = offsets[:-1]
        weights = updates["visits"].astype(np.float64)
        rows = updates["row"][starts]
        delta_sums[rows] += np.add.reduceat(
            updates["change"] * weights[:, None], starts
        )
        visit_counts[rows] += np.add.reduceat(weights, starts)
        shard_counts[rows] += np.diff(offsets)
    rows = np.flatnonzero(shard_counts)
    averaged = np.empty(len(rows), UPDATE_DTYPE)
    averaged["row"], averaged["visits"] = rows, visit_counts[rows] // shard_counts[rows]
    averaged["change"] = delta_sums[rows] / visit_counts[rows, None]
    yield {"updates": [averaged.tobytes()]}


def _count_tokens(chunk: pa.RecordBatch) -> Iterator[Columns]:
    words, counts = tokenize(chunk["text"]).strings().value_counts().flatten()
    yield {"word": words, "count": counts}


def _as_tokens(words: pa.Array) -> Words:
    """Treat each element of ``words`` as one token, including the empty end token."""
    tokens = split_words(words, LOWERCASE_TABLE)
    lengths = pc.binary_length(words).to_numpy().astype(np.int64)
    return replace(tokens, starts=tokens.text_starts, lengths=lengths)


def _count_slots(frequent: np.ndarray, batch: pa.RecordBatch) -> Columns:
    return {
        "slot": assign_slots(_as_tokens(batch["word"]), frequent),
        "count": batch["count"],
    }


def _train_round(
    maxent: MaxEnt, prev_visit_counts: np.ndarray, shards: DataFrame
) -> tuple[MaxEnt, np.ndarray]:
    """Run SGD on each shard and apply the mean update per row, weighted by shard visit counts."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # A plain copy would keep the unpickled dtypes, which make ``ufunc.at`` 20 times slower.
        local_model = replace(maxent, weights=maxent.weights.astype(np.float32))
        visit_counts = prev_visit_counts.astype(np.float64)
        rng = np.random.default_rng(0)
        for chunk in text_chunks(batches):
            local_model.descend(tokenize(chunk["text"]), visit_counts, rng)
        rows = np.flatnonzero(visit_counts > prev_visit_counts)
        updates = np.empty(len(rows), UPDATE_DTYPE)
        updates["row"], updates["visits"] = (
            rows,
            (visit_counts - prev_visit_counts)[rows],
        )
        updates["change"] = local_model.weights[rows] - maxent.weights[rows]
        block_ids = rows * _UPDATE_BLOCKS // len(visit_counts)
        offsets = run_offsets(block_ids)
        packed_updates = [
            updates[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
        ]
        yield {"block": block_ids[offsets[:-1]], "updates": packed_updates}

    shard_updates = map_partitions(shards, train_shard, "block long, updates binary")
    average = partial(average_updates, len(prev_visit_counts))
    averaged = map_partitions(
        shard_updates.repartition("block"), average, "updates binary"
    )
    # ``store`` releases this round's shuffle data (texts and updates); collecting alone would not.
    updates = _read_updates(collect_as_arrow(store(averaged)))
    weights = maxent.weights.copy()
    visit_counts = prev_visit_counts.copy()
    weights[updates["row"]] += updates["change"]
    visit_counts[updates["row"]] += updates["visits"]
    return replace(maxent, weights=weights), visit_counts


def _read_updates(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(table["updates"].to_pylist()), UPDATE_DTYPE)


def _score_texts(
    maxent: MaxEnt, slot_masses: np.ndarray, common: pa.Table, batch: pa.RecordBatch
) -> Iterator[Columns]:
    unseen_scores = []
    for chunk in text_chunks([batch]):
        tokens = tokenize(chunk["text"])
        slots, log_probs = maxent.log_probabilities(tokens)
        log_probs += np.log(SMOOTHING / slot_masses)[slots]
        unseen_scores.append(
            np.add.reduceat(log_probs, tokens.offsets[:-1]) / math.log(10)
        )

    tokens = tokenize(batch["text"])
    words = tokens.strings()
    common_indices = pc.index_in(words, common["word"]).fill_null(-1).to_numpy()
    lifts = np.append(np.log10(common["count"].to_numpy() / SMOOTHING + 1), 0.0)
    n_known = np.add.reduceat(common_indices >= 0, tokens.offsets[:-1])
    yield {
        "doc_id": batch["doc_id"],
        "n_tokens": tokens.counts,
        "n_known": n_known,
        "unseen_score": np.concatenate(unseen_scores),
        "lift": np.add.reduceat(lifts[common_indices], tokens.offsets[:-1]),
        "rare_words": to_list_array(
            words.filter(common_indices < 0),
            lengths_to_offsets(tokens.counts - n_known),
        ),
    }
