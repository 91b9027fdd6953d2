"""Train the segment model, then detect or redact PII in documents without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from reelmarket.llm.documents import select_id_and_text
from reelmarket.llm.pii.crf import SegmentModel, train
from reelmarket.llm.pii.examples import SPANS_TYPE
from reelmarket.llm.pii.patterns import KINDS, Span, find_base_spans
from reelmarket.llm.pii.segments import TRIGGER
from reelmarket.llm.tasks import (
    Columns,
    bounded_sample,
    collect_as_arrow,
    map_texts,
    store,
    text_chunks,
)


def fit(examples: DataFrame, max_examples: int = 3000, epochs: int = 3) -> SegmentModel:
    """Train on up to ``max_examples`` rows of ``examples(text, spans)``, each about one sentence.

    Spans are structs of ``kind``, ``start`` and ``end``, from annotators or from ``weak_examples``.
    Spans of unknown kinds are ignored. A model trained on no examples detects nothing.
    """
    valid_examples = store(examples.select("text", "spans").dropna())
    rows = collect_as_arrow(
        bounded_sample(valid_examples, max_examples, "text")
    ).to_pylist()
    spans = [
        [
            (KINDS.index(s["kind"]), s["start"], s["end"])
            for s in row["spans"]
            if s["kind"] in KINDS
        ]
        for row in rows
    ]
    return train([row["text"] for row in rows], spans, epochs)


def find_personal_data(docs: DataFrame, model: SegmentModel) -> DataFrame:
    """Return ``doc_id``, the regex matches (``base_spans``) and all ``spans`` for every row.

    The model only adds spans, which may overlap the base spans. Spans are sorted by kind, in
    ``KINDS`` order, then by start. Offsets are in code points and end-exclusive. A null text has
    no spans. Null and duplicate IDs are passed through unchanged.
    """

    def with_kind_names(spans: list[Span]) -> list[tuple]:
        return [(KINDS[kind], start, end) for kind, start, end in spans]

    def detect_in_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        base_spans, all_spans = (
            list(map(with_kind_names, spans))
            for spans in _detect_spans(chunk["text"], model)
        )
        yield {"doc_id": chunk["doc_id"], "base_spans": base_spans, "spans": all_spans}

    schema = f"doc_id long, base_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
    return store(map_texts(select_id_and_text(docs), detect_in_chunk, schema))


def redact(docs: DataFrame, model: SegmentModel) -> DataFrame:
    """Return ``docs`` with each PII span in ``text`` replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the earliest one. A null text stays null. All
    other columns are preserved, so the result can be passed to any other operator.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.string())]
        for chunk in text_chunks([pa.record_batch({"text": texts})]):
            _, spans = _detect_spans(chunk["text"], model)
            parts.append(
                pa.array(map(_redact, chunk["text"].to_pylist(), spans), pa.string())
            )
        return pa.concat_arrays(parts)

    return docs.withColumn("text", redact_udf(col("text").cast("string")))


def _detect_spans(
    texts: pa.Array, model: SegmentModel
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return each text's base spans, and their union with the model's predictions.

    Every base span contains a trigger, so prefiltering on triggers does not drop any.
    """
    is_candidate = (
        pc.match_substring_regex(texts, TRIGGER) if model.gated else texts.is_valid()
    )
    rows = np.flatnonzero(is_candidate.fill_null(False))
    candidate_texts = texts.take(rows).to_pylist()
    base_spans = [[]] * len(texts)
    all_spans = [[]] * len(texts)
    for row, text, model_spans in zip(
        rows, candidate_texts, model.decode(candidate_texts)
    ):
        base_spans[row] = find_base_spans(text)
        all_spans[row] = sorted({*base_spans[row], *model_spans})
    return base_spans, all_spans


def _redact(text: str | None, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{KINDS[kind].upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:] if spans else text
