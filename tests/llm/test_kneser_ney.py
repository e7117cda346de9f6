import math
import shutil
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyarrow import fs

from haulbook.llm import hash_arrays, queries
from haulbook.llm.hash_arrays import HashArrays
from haulbook.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    NgramModel,
    score_texts,
    train_ngram_model,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_sample_table,
    to_tuples,
)

START, END = "start", "end"


class ReferenceKneserNey:
    """Dictionary-based reference implementation of textbook interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.words = Counter(ngram[-1] for text in texts for ngram in self.grams(text))
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )

        self.discounts = {}
        self.totals = Counter()
        self.set_aside = defaultdict(float)
        for length, counts in self.counts.items():
            n = Counter(counts.values())
            can_estimate = all(n[count] for count in (1, 2, 3, 4))
            estimates = [
                (
                    c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
                    if can_estimate
                    else 0
                )
                for c in (1, 2, 3)
            ]
            self.discounts[length] = [
                0,
                *(estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS),
            ]
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.set_aside[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def grams(self, text: str | None) -> list[tuple]:
        tokens = (
            [START] * (self.order - 1) + (text or "").encode().lower().split() + [END]
        )
        return list(zip(*(tokens[i:] for i in range(self.order))))

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        if not self.totals[ngram[:-1]]:
            return self.chance(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.set_aside[ngram[:-1]] * self.chance(ngram[1:])
        ) / self.totals[ngram[:-1]]

    def report(self, text: str | None, total_tokens: int) -> tuple:
        ngrams = self.grams(text)
        counts = [self.words[ngram[-1]] for ngram in ngrams]
        unigram_score = sum(
            math.log10((count + 0.5) / (total_tokens + 0.5 * (len(self.words) + 1)))
            for count in counts
        )
        score = sum(math.log10(self.chance(ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(map(bool, counts)),
            unigram_score,
            score,
            10 ** (-score / len(ngrams)),
        )


def assert_scores_match_reference(reference: ReferenceKneserNey, scored_df) -> None:
    total_tokens = reference.words.total()
    for text, *actual in to_tuples(scored_df, "text", "likelihood.*"):
        assert actual == pytest.approx(reference.report(text, total_tokens), rel=1e-9)


def test_reference_probabilities_sum_to_one_in_every_context():
    reference = ReferenceKneserNey(
        [generate_prose(n, 200, ("a", "b", "c")) for n in range(20)] + [""], 3
    )
    for context in [
        (START, START),
        (START, b"a"),
        (b"a", b"b"),
        (b"new", b"b"),
        (b"a", b"new"),
    ]:
        assert sum(
            reference.chance((*context, word)) for word in [*reference.words, b"new"]
        ) == pytest.approx(1)


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    texts = dict(to_tuples(read_sample_table(data_dir, "documents"), "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceKneserNey(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 3
    )
    total_tokens = reference.words.total()

    rows = queries.document_likelihoods(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for doc_id, is_held_out, n_tokens, n_known, train_tokens, *scores in rows:
        assert (is_held_out, train_tokens) == (doc_id in held_out_ids, total_tokens)
        assert (n_tokens, n_known, *scores) == pytest.approx(
            reference.report(texts[doc_id], total_tokens), rel=1e-9
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize(
    ("order", "shard_entries", "fan_out"),
    [(1, 1 << 19, 512), (2, 1500, 512), (4, 9000, 2)],
)
def test_edge_cases_match_reference_across_shard_sizes_and_fan_outs(
    spark, tmp_path, order, shard_entries, fan_out
):
    rows = [(n, generate_prose(n, n * 3)) for n in range(40)] + [
        (50, "of the " * 4000),
        (51, "Of THE É é"),
    ]
    rows += [(doc_id, text and text[:20_000]) for doc_id, text in make_edge_case_rows()]
    model = train_ngram_model(
        make_documents_df(spark, rows),
        str(tmp_path / "a model"),
        order,
        shard_entries,
        fan_out,
    )
    unseen_rows = [
        (60, "never seen before"),
        (61, f"{generate_prose(5, 15)} new {generate_prose(6, 18)}"),
    ]
    scored_df = score_texts(
        make_documents_df(spark, rows + unseen_rows + make_edge_case_rows()), model
    )
    assert scored_df.count() == len(rows + unseen_rows + make_edge_case_rows())
    assert_scores_match_reference(
        ReferenceKneserNey([text for _, text in rows], order), scored_df
    )


def test_long_text_of_one_repeated_word_scores_correctly_with_empty_shards(
    spark, tmp_path
):
    corpus = make_documents_df(spark, [(1, "again " * 100_000)])
    model = train_ngram_model(corpus, str(tmp_path), shard_entries=12_000, fan_out=3)
    assert model.files.gram_shards == 9
    assert_scores_match_reference(
        ReferenceKneserNey(["again " * 100_000], 3), score_texts(corpus, model)
    )


def test_later_batches_do_not_overwrite_earlier_shards(spark, tmp_path):
    rows = [(n, generate_prose(n, 100)) for n in range(20)]
    model = train_ngram_model(
        make_documents_df(spark, rows),
        str(tmp_path),
        order=2,
        shard_entries=300,
        fan_out=2,
    )
    assert model.files.gram_shards > 4
    assert_scores_match_reference(
        ReferenceKneserNey([text for _, text in rows], 2),
        score_texts(make_documents_df(spark, rows), model),
    )


def test_model_loads_from_copied_directory_and_cannot_be_overwritten(spark, tmp_path):
    corpus = make_documents_df(spark, [(1, "a b a c"), (2, "a b")])
    train_ngram_model(corpus, str(tmp_path / "model"))
    loaded_model = NgramModel.load(
        spark, shutil.copytree(tmp_path / "model", str(tmp_path / "copy"))
    )
    assert loaded_model.files.folder.endswith("/copy")
    assert_scores_match_reference(
        ReferenceKneserNey(["a b a c", "a b"], 3), score_texts(corpus, loaded_model)
    )
    with pytest.raises(FileExistsError):
        train_ngram_model(corpus, str(tmp_path / "model"))


def test_empty_table(spark, tmp_path):
    model = train_ngram_model(make_documents_df(spark, []), str(tmp_path))
    assert score_texts(make_documents_df(spark, []), model).collect() == []
    assert to_tuples(
        score_texts(make_documents_df(spark, [(1, "two words")]), model), "likelihood.*"
    ) == [(3, 0, 0, 0, 1)]


@pytest.mark.parametrize("tail_bits", [32, 64])
def test_hash_array_lookup_with_and_without_memory_mapping(spark, tmp_path, tail_bits):
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = rng.integers(1, 30, (40_000, 2)) ** 9
    counts[30_000:] = 0
    table = HashArrays(tmp_path.as_uri(), shards=3, columns=2, tail_bits=tail_bits)
    for shard in range(3):
        indices = np.flatnonzero(table.shard_of(hashes[:30_000]) == shard)
        indices = indices[np.argsort(hashes[indices])]
        table.write_shard(shard, hashes[indices], counts[indices].T)
    assert (table.look_up(hashes) == counts).all()

    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    with patch.object(
        hash_arrays, "locate", lambda path: (remote_fs, path.rpartition("/")[2])
    ):
        assert (replace(table).look_up(hashes) == counts).all()
