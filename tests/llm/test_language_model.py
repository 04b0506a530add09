import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from liftledger.llm import sharded_maxent
from liftledger.llm.language_model import LanguageModel, TrainingSettings
from liftledger.llm.maxent import MaxEnt, histories_of, seeds_of
from liftledger.llm.vocabulary import FrequentTokens, tokenize
from tests.llm.brute_force import reference_scores, tokens_of
from tests.llm.support import (
    documents,
    sort_rows,
    make_corpus,
    make_edge_case_rows,
    prose,
)

SMALL_SETTINGS = TrainingSettings(
    width=6, hash_bits=12, steps=3, penalty=1.0, max_broadcast_tokens=40
)


def patterned(seed: int) -> str:
    """Generate random text in which each word ``w<n>`` is followed by ``p<n>`` two positions later."""
    rng = random.Random(seed)
    return " ".join(
        f"w{i} w{j} p{i} p{j}" for i, j in (rng.sample(range(8), 2) for _ in range(20))
    )


def test_tokenizes_sliced_arrow_array():
    texts = [text or "" for _, text, _ in make_edge_case_rows()] + [
        " Lead  And\tTRAIL É \n"
    ]
    tokens = tokenize(pa.array([text.encode() for text in texts])[1:])
    assert tokens.distinct.take(tokens.places).to_pylist() == [
        token for text in texts[1:] for token in tokens_of(text)
    ]
    assert tokens.per_text.tolist() == [len(tokens_of(text)) for text in texts[1:]]


def test_probabilities_sum_to_one_and_sampled_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    model = MaxEnt(rng.random((3, 3)), rng.normal(0, 0.5, (8, 3)).astype(np.float32))
    sequences = np.array([[4, 0, 7, next_symbol] for next_symbol in range(9)])
    assert (
        10 ** model.log10_probabilities(sequences.ravel(), np.full(9, 4))[3::4]
    ).sum() == pytest.approx(1)

    symbols = rng.integers(9, size=100_000)
    lengths = np.full(1_000, 100)
    counts = np.zeros((2, 8, 3))
    model.add_counts(symbols, lengths, *counts)
    gradient = counts[0] - counts[1]
    delta = (0.01 * gradient / np.linalg.norm(gradient)).astype(np.float32)
    perturbed_models = [
        MaxEnt(model.masses, model.weights + offset) for offset in (delta, -delta)
    ]
    log_probs_plus, log_probs_minus = (
        perturbed.log10_probabilities(symbols, lengths)
        for perturbed in perturbed_models
    )
    assert (log_probs_plus - log_probs_minus).sum() * math.log(10) / 2 == pytest.approx(
        (gradient * delta).sum(), rel=0.02
    )


def test_broadcast_and_joined_token_counts_are_exact_on_edge_cases(spark):
    training_rows = make_edge_case_rows()
    unseen_rows = [(20, f"{prose(20)} never-seen {'long' * 50}", "a")]
    model = LanguageModel.train(
        documents(spark, [*training_rows, (21, "long" * 50, "a")]), SMALL_SETTINGS
    )
    assert 0 < len(model.frequent.tokens) <= 40 < model.n_distinct
    n_shared_symbols = SMALL_SETTINGS.width**2 - model.frequent.n_own
    assert model.maxent.masses.sum() == pytest.approx(
        model.n_tokens + 0.1 * (model.n_distinct + n_shared_symbols)
    )

    scored_rows = model.score(documents(spark, training_rows + unseen_rows)).collect()
    texts = [text for _, text, _ in training_rows] + ["long" * 50]
    assert sort_rows(row[:4] for row in scored_rows) == reference_scores(
        texts, training_rows + unseen_rows
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def reference_probability(model: MaxEnt, prefix_codes: list[int], code: int) -> float:
    """Return a single symbol's probability given the preceding token codes, computed with dense softmaxes."""

    def path_from_root(symbol: int) -> list[int]:
        row = symbol // model.width
        return (
            [symbol]
            if row < model.width
            else [*path_from_root(int(model.parents[row - model.width])), symbol]
        )

    def mix_hash(state: int, *values: int) -> int:
        for value in values:
            state = (
                ((state << 32 | state >> 32) % 2**64 ^ value)
                * 0x9E3779B97F4A7C15
                % 2**64
            )
        return state

    def softmax(features: list[int], masses: np.ndarray) -> np.ndarray:
        scores = masses * np.exp(
            sum(
                model.weights[feature * len(model.weights) >> 64].astype(float)
                for feature in features
            )
        )
        return scores / scores.sum()

    histories = [
        [2**32] * 3 + sequence
        for sequence in (
            [path_from_root(c % model.masses.size)[0] for c in prefix_codes],
            prefix_codes,
        )
    ]
    contexts = [
        [history[-lag] for lag in lags]
        for history in histories
        for lags in ((1,), (1, 2), (2,), (3,))
    ]
    features = [mix_hash(2 * i, *context) for i, context in enumerate(contexts, 1)]
    steps = [
        divmod(symbol, model.width)
        for symbol in path_from_root(code % model.masses.size)
    ]
    member_probs = (
        softmax([mix_hash(feature, row) for feature in features], model.masses[row])[
            member
        ]
        for row, member in steps
    )
    return softmax(features, model.masses[: model.width].sum(axis=1))[
        steps[0][0]
    ] * math.prod(member_probs)


def test_scores_match_dense_reference(spark):
    texts = [f"{patterned(seed)} {prose(seed, 200)}" for seed in range(600)]
    model = LanguageModel.train(
        make_corpus(spark, texts), replace(SMALL_SETTINGS, max_broadcast_tokens=27)
    )
    counts = Counter(token for text in texts for token in tokens_of(text))
    eval_texts = [texts[0], "w1 never-seen p1", ""]
    assert 0 < len(model.frequent.tokens) <= 27 and model.maxent.weights.any()
    for text, row in zip(
        eval_texts,
        sorted(model.score(make_corpus(spark, eval_texts)).collect()),
        strict=True,
    ):
        codes = model.frequent.look_up(pa.array(tokens_of(text)))[0].tolist()
        expected = 0
        for i, (token, code) in enumerate(zip(tokens_of(text), codes, strict=True)):
            emission_prob = (counts[token] + 0.1) / model.maxent.masses.flat[
                code % model.maxent.masses.size
            ]
            expected += math.log10(
                emission_prob * reference_probability(model.maxent, codes[:i], code)
            )
        assert row.score == pytest.approx(expected, rel=1e-5)


def test_learns_word_order_regardless_of_partitioning(spark):
    docs = make_corpus(spark, map(patterned, range(400)))
    words = patterned(999).split()
    model = LanguageModel.train(docs, SMALL_SETTINGS)
    held_out_df = make_corpus(
        spark, [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    )
    ordered, shuffled = sorted(model.score(held_out_df).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        shuffled.score < shuffled.base_score
        and ordered.score > 0.6 * ordered.base_score
    )
    assert np.array_equal(
        LanguageModel.train(docs.repartition(3), SMALL_SETTINGS).maxent.weights,
        model.maxent.weights,
    )


def test_words_with_same_suffix_are_distinct_contexts(spark):
    common_text = " ".join(f"w{i}" for i in range(30))
    model = LanguageModel.train(
        make_corpus(spark, [common_text] * 200 + ["walking w1", "talking w2"] * 100),
        SMALL_SETTINGS,
    )
    seen, swapped = sorted(
        model.score(make_corpus(spark, ["walking w1", "talking w1"])).collect()
    )
    assert (
        seen.base_score == pytest.approx(swapped.base_score)
        and seen.score > swapped.score + 0.1
    )


def test_larger_corpus_assigns_distinct_symbols_to_more_words(spark):
    words = [f"{i}ing" for i in range(30)]
    model = LanguageModel.train(
        make_corpus(spark, [" ".join(words * 10)] * 1_000), SMALL_SETTINGS
    )
    codes = model.frequent.look_up(pa.array([word.encode() for word in words]))[0]
    assert len(set(codes % model.frequent.n_symbols)) == len(words)

    def predict_next(context: int, candidates: np.ndarray) -> np.ndarray:
        pairs = np.column_stack([np.full(len(candidates), context), candidates])
        return (
            10
            ** model.maxent.log10_probabilities(pairs.ravel(), np.full(len(pairs), 2))[
                1::2
            ]
        )

    assert predict_next(codes[7], codes)[8] > predict_next(codes[7], codes)[9]
    assert predict_next(codes[8], codes)[9] > predict_next(codes[8], codes)[8]
    assert predict_next(
        codes[7], np.r_[model.frequent.own_symbols, model.frequent.shared_symbols]
    ).sum() == pytest.approx(1)


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    model = LanguageModel.train(documents(spark, []), SMALL_SETTINGS)
    (row,) = model.score(make_corpus(spark, ["two words"])).collect()
    assert row[:4] == (0, 3, 0, pytest.approx(0)) and row.score == pytest.approx(
        -3 * math.log10(SMALL_SETTINGS.width**2)
    )
    assert model.score(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="width"):
        TrainingSettings(width=1_000)
    with pytest.raises(ValueError, match="use shards"):
        TrainingSettings(hash_bits=30)


def collect_shards(model: LanguageModel) -> list[MaxEnt]:
    shards = [model.maxent.blank() for _ in range(model.maxent.shards)]
    for shard_id, start_row, data in model.maxent.weights.collect():
        rows = np.frombuffer(data, np.float32).reshape(-1, SMALL_SETTINGS.width)
        shards[shard_id].weights[start_row : start_row + len(rows)] = rows
    return shards


def test_single_shard_in_multiple_chunks_matches_broadcast_model(spark, monkeypatch):
    docs = documents(
        spark,
        make_edge_case_rows()
        + [(100 + seed, patterned(seed), "a") for seed in range(100)],
    )
    broadcast_model = LanguageModel.train(docs, replace(SMALL_SETTINGS, steps=2))
    monkeypatch.setattr(
        sharded_maxent, "TOKENS_PER_PIECE", broadcast_model.n_tokens // 5
    )
    sharded_model = LanguageModel.train(
        docs.repartition(5), replace(SMALL_SETTINGS, steps=2, shards=1)
    )
    assert broadcast_model.maxent.weights.any() and np.array_equal(
        collect_shards(sharded_model)[0].weights, broadcast_model.maxent.weights
    )
    expected = [pytest.approx(row) for row in sort_rows(broadcast_model.score(docs))]
    assert sort_rows(sharded_model.score(docs)) == expected
    assert sharded_model.score(documents(spark, [])).isEmpty()


def test_sharding_increases_capacity_and_matches_dense_reference(spark):
    texts = [patterned(seed) for seed in range(300)]
    low_capacity_settings = replace(SMALL_SETTINGS, hash_bits=3, steps=2)
    model = LanguageModel.train(
        make_corpus(spark, texts), replace(low_capacity_settings, shards=7)
    )
    held_out_df = make_corpus(spark, [patterned(999)])
    (row,) = model.score(held_out_df).collect()
    (unsharded_row,) = (
        LanguageModel.train(make_corpus(spark, texts), low_capacity_settings)
        .score(held_out_df)
        .collect()
    )
    assert row.score > unsharded_row.score > row.base_score

    counts = Counter(token for text in texts for token in tokens_of(text))
    tokens = tokens_of(patterned(999))
    shards, codes, expected = (
        collect_shards(model),
        model.frequent.look_up(pa.array(tokens))[0],
        0,
    )
    shard_ids = sharded_maxent.assign_shards(
        histories_of(codes, np.array([len(codes)])), len(shards)
    )
    for i, (token, code, shard_id) in enumerate(
        zip(tokens, codes.tolist(), shard_ids, strict=True)
    ):
        emission_prob = (counts[token] + 0.1) / shards[shard_id].masses.flat[
            code % shards[shard_id].masses.size
        ]
        expected += math.log10(
            emission_prob
            * reference_probability(shards[shard_id], codes[:i].tolist(), code)
        )
    assert len(set(shard_ids)) > 3 and row.score == pytest.approx(expected, rel=1e-5)

    dense_models = [model.maxent.blank() for _ in shards]
    for step in range(low_capacity_settings.steps):
        sums = np.zeros((len(dense_models), 2, *dense_models[0].weights.shape))
        for doc in (
            make_corpus(spark, texts)
            .where(
                f"pmod(xxhash64(doc_id, text), {low_capacity_settings.steps}) = {step}"
            )
            .collect()
        ):
            codes = model.frequent.look_up(pa.array(tokens_of(doc.text)))[0]
            histories, seeds = (
                fn(codes, np.array([len(codes)])) for fn in (histories_of, seeds_of)
            )
            for shard_id, dense in enumerate(dense_models):
                in_shard = (
                    sharded_maxent.assign_shards(histories, len(dense_models))
                    == shard_id
                )
                dense.add_counts_after(
                    histories[:, in_shard], seeds[in_shard], *sums[shard_id]
                )
        dense_models = [
            dense.updated(*shard_sums, low_capacity_settings.penalty)
            for dense, shard_sums in zip(dense_models, sums, strict=True)
        ]
    assert all(
        np.array_equal(dense.weights, shard.weights)
        for dense, shard in zip(dense_models, shards, strict=True)
    )


@pytest.mark.parametrize("n_frequent", [0, 1, 3_000])
def test_hash_collisions_preserve_token_counts(n_frequent):
    words = [b"", *(b"w%d" % i for i in range(9_000))]
    counts = np.arange(n_frequent, 0, -1)
    frequent = FrequentTokens.arranged(
        pa.array(words[:n_frequent], pa.binary()), counts, 4, 20
    )
    actual = frequent.look_up(pa.array(words[::-1], pa.binary()))[1]
    assert actual[::-1].tolist() == [*counts, *[0] * (len(words) - n_frequent)]


@pytest.mark.parametrize("width", [3, 32, 256])
def test_sort_based_counts_match_naive_accumulation(width, monkeypatch):
    monkeypatch.setattr("liftledger.llm.maxent._SYMBOLS_PER_SORT", 70)
    rng = np.random.default_rng(width)
    model = MaxEnt(
        rng.random((width, width)),
        rng.normal(0, 0.3, (2**10, width)).astype(np.float32),
    )
    codes = rng.integers(0, 2**32, 200)
    lengths = np.array([1, 150, 49])
    actual, expected = np.zeros((2, 2, *model.weights.shape))
    model.add_counts(codes, lengths, *actual)

    offsets = seeds_of(codes, lengths).astype(np.float32) / 2**24
    for step in model._softmaxes(histories_of(codes, lengths)):
        samples = model._drawn(step, offsets[step.places])
        for rows in step.rows:
            for row, outcome, *row_samples in zip(
                rows, step.outcomes, *samples, strict=True
            ):
                expected[0, row, outcome] += 1
                for sample in row_samples:
                    expected[1, row, sample] += 1 / len(row_samples)
    assert np.array_equal(actual, expected)


@pytest.mark.parametrize("largest", [1, 6])
def test_scores_match_for_16_bit_and_32_bit_weights(largest):
    rng = np.random.default_rng(0)
    quantized = MaxEnt(
        rng.random((4, 4)),
        (largest - rng.integers(0, 2**11, (64, 4)) / 2**11).astype(np.float32),
    )
    # Softmax is invariant to adding a constant to all weights.
    shifted = replace(quantized, weights=quantized.weights - np.float32(largest + 1e-4))
    inputs = rng.integers(0, 2**32, 50), np.array([50])
    assert (quantized._in_units.itemsize, shifted._in_units.itemsize) == (
        2 if largest == 1 else 4,
        4,
    )
    assert quantized.log10_probabilities(*inputs) == pytest.approx(
        shifted.log10_probabilities(*inputs), abs=1e-5
    )
