"""Mine and count the words, prefixes and regex patterns that may indicate toxicity.

A *cue* is a lowercase word, or a word prefix followed by ``*``. Some come from the built-in
lexicons. The rest are mined from labelled documents to cover other languages and local slang.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    explode,
    left,
    lit,
    log,
    when,
)

from reelmarket.llm.arrays import to_list_array, lengths_to_offsets, run_offsets
from reelmarket.llm.documents import KEY_TYPE, select_key_and_text
from reelmarket.llm.tasks import (
    BATCH_BYTES,
    Columns,
    collect_as_arrow,
    map_texts,
    store,
)
from reelmarket.llm.words import ALPHANUMERIC_TABLE, split_words

# Common abusive English terms by category. Many have benign uses, which the label model accounts for.
LEXICONS = {
    "insults": "cretin dimwit dumbass fool halfwit idiot idiots imbecile jerk loser moron scumbag",
    "contempt": "brainless despicable disgusting dumb filth pathetic stupid ugly vile worthless",
    "profanity": "asshole bastard bitch bullshit crap damn fuck fucking piss shit",
    "violence": "choke exterminate hate kill lynch murder slaughter stab strangle",
}

# RE2 patterns for phrases and typography that are common in abusive text.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such an?|nothing but|a piece of|a waste of)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody likes you)\b",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will) (?:kill|hurt|find|destroy) you\b",
    "masked_word": r"[A-Za-z][*#$%]{2,}[A-Za-z]",
    "shouting": r"[A-Z]{4,}!",
}

STEM_LENGTHS = range(3, 9)

# Minimum log-likelihood ratio and lift (toxic-to-clean frequency ratio) for a mined cue.
MIN_EVIDENCE, MIN_LIFT = 6.0, 5.0

_EVIDENCE_SCHEMA = f"key {KEY_TYPE}, n_words long, cues array<int>, hits array<int>, patterns array<int>"


@dataclass(frozen=True)
class MinedCue:
    term: str
    evidence: float
    lift: float


def mine_cues(labelled_docs: DataFrame) -> list[MinedCue]:
    """Return the cues associated with toxic rows of ``labelled_docs(text, toxic)``, strongest first.

    A word is counted once per document, and a prefix once per distinct word that starts with it.
    """
    count_aggs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    partial_counts = map_texts(
        labelled_docs,
        _count_words_by_label,
        "word string, toxic long, clean long",
        BATCH_BYTES,
    )
    word_counts = store(partial_counts.groupBy("word").agg(*count_aggs))
    total_toxic, total_clean = word_counts.agg(*count_aggs).first()
    if not total_toxic or not total_clean:
        return []

    prefixes = [
        when(F.length("word") >= length, concat(left("word", lit(length)), lit("*")))
        for length in STEM_LENGTHS
    ]
    terms = word_counts.withColumn("term", explode(array("word", *prefixes))).dropna()
    toxic_count = col("toxic")
    clean_count = col("clean")
    pooled_rate = (toxic_count + clean_count) / (total_toxic + total_clean)
    log_likelihood_ratio = sum(
        coalesce(count * log(count / total / pooled_rate), lit(0.0))
        for count, total in ((toxic_count, total_toxic), (clean_count, total_clean))
    )
    lift = toxic_count / total_toxic / ((clean_count + 0.5) / total_clean)
    specificity_order = col("term").endswith("*"), desc(F.length("term")), "term"
    ranked_terms = (
        terms.groupBy("term")
        .agg(*count_aggs)
        .select("term", log_likelihood_ratio.alias("evidence"), lift.alias("lift"))
        .filter((col("evidence") >= MIN_EVIDENCE) & (col("lift") >= MIN_LIFT))
        .orderBy(desc("evidence"), *specificity_order)
    )
    return [MinedCue(**row) for row in collect_as_arrow(ranked_terms).to_pylist()]


def extract_evidence(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Compute sparse counts of ``terms`` and pattern match counts over each document's full text."""
    term_ids_by_length = {length: {} for length in (None, *STEM_LENGTHS)}
    for term_id, term in enumerate(terms):
        term_ids_by_length[len(term) - 1 if term.endswith("*") else None][
            term.rstrip("*")
        ] = term_id
    lookups = [
        (
            length,
            pa.array(list(term_ids), pa.string()),
            np.array([*term_ids.values(), -1], np.int32),
        )
        for length, term_ids in term_ids_by_length.items()
    ]

    def count_matches(chunk: pa.RecordBatch) -> Iterator[Columns]:
        word_counts, doc_indices, words = _encode_words(chunk["text"])
        word_ids = words.indices.to_numpy()
        encoded_pairs = []
        for length, vocabulary, term_ids in lookups:
            prefixes = pc.utf8_slice_codeunits(words.dictionary, 0, length or 2**31)
            vocab_indices = pc.index_in(prefixes, vocabulary).fill_null(-1)
            word_to_cue = term_ids[vocab_indices.to_numpy()]
            token_indices = np.flatnonzero((word_to_cue >= 0)[word_ids])
            encoded_pairs.append(
                doc_indices[token_indices] * len(terms)
                + word_to_cue[word_ids[token_indices]]
            )
        unique_pairs, hits = np.unique(
            np.concatenate(encoded_pairs), return_counts=True
        )
        row_indices, cue_ids = np.divmod(unique_pairs, len(terms))
        offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(chunk)))
        match_counts = [
            pc.count_substring_regex(chunk["text"], regex)
            for regex in PATTERNS.values()
        ]
        pattern_counts = np.column_stack(
            [column.fill_null(0) for column in match_counts]
        )
        yield {
            "key": chunk["key"],
            "n_words": word_counts,
            "cues": to_list_array(cue_ids, offsets),
            "hits": to_list_array(hits, offsets),
            "patterns": to_list_array(
                pattern_counts.ravel(), np.arange(len(chunk) + 1) * len(PATTERNS)
            ),
        }

    return store(
        map_texts(
            select_key_and_text(docs), count_matches, _EVIDENCE_SCHEMA, BATCH_BYTES
        )
    )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.DictionaryArray]:
    words = split_words(pc.utf8_lower(texts), ALPHANUMERIC_TABLE)
    return words.counts, words.owners(), words.strings().dictionary_encode()


def _count_words_by_label(chunk: pa.RecordBatch) -> Iterator[Columns]:
    _, doc_indices, words = _encode_words(chunk["text"])
    vocab_size = len(words.dictionary)
    encoded_pairs = np.sort(doc_indices * vocab_size + words.indices.to_numpy())
    row_indices, word_ids = np.divmod(
        encoded_pairs[run_offsets(encoded_pairs)[:-1]], vocab_size
    )
    is_toxic = chunk["toxic"].to_numpy()[row_indices] == 1
    yield {
        "word": words.dictionary,
        "toxic": np.bincount(word_ids[is_toxic], minlength=vocab_size),
        "clean": np.bincount(word_ids[~is_toxic], minlength=vocab_size),
    }
