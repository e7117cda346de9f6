"""Train a language identifier on labelled documents and apply it to full texts, including code-switched ones."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, when, xxhash64

from haulbook.llm.language_tagger import LanguageTagger, WordFeatures, fit_tagger
from haulbook.llm.texts import (
    Texts,
    changes,
    to_list_array,
    to_struct_array,
    make_text_udf,
)
from haulbook.operators.joins import lookup
from haulbook.sources.scratch import materialize

UNDETERMINED = "und"

_SPAN_TYPE = pa.struct({"lang": pa.string(), "start": pa.int64(), "end": pa.int64()})
_LABEL_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


def train_tagger(
    documents: DataFrame,
    examples_per_language: int = 500,
    max_examples: int = 20_000,
    lexicon_size: int = 200,
    mean_run_length: int = 20,
    steps: int = 40,
    seed: int = 0,
) -> LanguageTagger:
    """Train a word-level language tagger on the `text` and `lang` columns of `documents`.

    The sample is bounded by row count: about `examples_per_language` distinct texts per language, sampled by hash,
    and at most `max_examples` in total, taken round-robin across languages. Texts are not truncated. A language's
    lexicon holds its `lexicon_size` most frequent words. Training runs for `steps` batches, in which the language
    switches about every `mean_run_length` words.

    Duplicate texts count once. Rows with a null `lang` or a text without letters are skipped, and empty input
    gives a model with no languages. Other columns are ignored.
    """
    labelled = documents.where("lang IS NOT NULL").select(
        "lang", "text", xxhash64("text", lit(seed)).alias("draw")
    )
    text_hashes = materialize(
        labelled.where(col("text").rlike(r"\p{L}")).select("lang", "draw").distinct()
    )
    lang_stats = text_hashes.groupBy("lang").agg(
        count("*").alias("texts"), F.min("draw").alias("first_draw")
    )
    # Estimate each text's rank within its language from its hash to avoid a sort. The minimum hash always qualifies.
    rank = when(col("draw") == col("first_draw"), 0).otherwise(
        (col("draw") / 2.0**64 + 0.5) * col("texts")
    )
    ranked = lookup(
        text_hashes, lang_stats, ["lang"], "inner", spread_by="draw"
    ).select("lang", "draw", rank.alias("rank"))
    sampled_keys = (
        ranked.where(col("rank") <= examples_per_language)
        .orderBy("rank", "lang")
        .limit(max_examples)
    )
    examples = labelled.join(broadcast(sampled_keys), ["lang", "draw"]).groupBy(
        "lang", "draw"
    )
    sample = sorted(
        examples.agg(F.min(col("text").cast("binary")).alias("text")).collect()
    )
    texts = [row.text.decode(errors="replace") for row in sample]
    return fit_tagger(
        texts, [row.lang for row in sample], lexicon_size, mean_run_length, steps, seed
    )


def identify_languages(
    documents: DataFrame, model: LanguageTagger, output_col: str = "language"
) -> DataFrame:
    """Tag every word of each `text` with a language, and add or replace the struct column `output_col`:

    lang   the language with the highest expected word count, with ties broken by name
    score  the expected fraction of words in that language
    spans  runs of words with the same most likely language, as code point offsets with exclusive ends

    Null texts and texts without letters are labelled `und` with score 0, as are all texts if the model has no
    languages. Labels depend only on the row's full `text`, so duplicates get the same label and no shuffle is needed.
    Other columns pass through, and empty input gives empty output. The model's size depends only on its languages.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return documents.withColumn(
        output_col,
        make_text_udf(
            lambda texts: _label_texts(texts, broadcast_model.value), _LABEL_TYPE
        )("text"),
    )


def _label_texts(texts: Texts, model: LanguageTagger) -> pa.StructArray:
    decoded = [
        texts.data[start:end].decode(errors="replace")
        for start, end in pairwise(texts.offsets.tolist())
    ]
    features = WordFeatures(decoded, model.codes)
    words = features.words
    text_indices = features.words.owners
    if not len(words) or not model.languages:
        return pa.array([(UNDETERMINED, 0.0, [])] * len(texts), _LABEL_TYPE)

    labels = pa.array([*model.languages, UNDETERMINED])
    marginals = model.marginals(features)
    expected_counts = np.stack(
        [np.bincount(text_indices, column, len(texts)) for column in marginals.T],
        axis=1,
    )
    predicted = marginals.argmax(axis=1)
    is_span_start = changes(predicted) | changes(text_indices)
    text_offsets = features.offsets[text_indices[is_span_start]]
    starts = words.starts[is_span_start] - text_offsets
    ends = words.ends[np.roll(is_span_start, -1)] - text_offsets
    return to_struct_array(
        lang=labels.take(
            np.where(
                words.per_text > 0, expected_counts.argmax(axis=1), len(model.languages)
            )
        ),
        score=(expected_counts.max(axis=1) / np.maximum(words.per_text, 1)).clip(0, 1),
        spans=to_list_array(
            to_struct_array(
                lang=labels.take(predicted[is_span_start]), start=starts, end=ends
            ),
            text_indices[is_span_start],
            len(texts),
        ),
    )
