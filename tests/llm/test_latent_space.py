"""The products behind the latent space against a dense matrix of made-up passages."""

from __future__ import annotations

import numpy as np

from abatekit.llm.decontamination import (
    FEATURES, PASSAGE, STRIDE, WordNumbers, fitted_space, inverse_frequencies, latent_space, numbered,
    passage_sums, spread_back, word_statistics,
)


def test_products_equal_those_of_the_dense_matrix():
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, 60, n) for n in (1, 15, 16, 17, 40, 100, 33)]
    dense = np.zeros((sum(-(-len(t) // STRIDE) for t in texts), FEATURES))
    row = 0
    for t in texts:
        for start in range(0, len(t), STRIDE):
            np.add.at(dense[row], t[start:start + PASSAGE], 1)
            row += 1
    block = rng.standard_normal((FEATURES, 5))
    sums, text, _ = passage_sums(texts, block)
    assert np.allclose(sums, dense @ block)
    assert np.allclose(spread_back(texts, sums, text), dense.T @ (dense @ block))


def test_the_space_of_few_or_no_texts_is_finite(spark):
    docs = spark.createDataFrame([(1, "a b c a"), (2, None), (None, "d e")], "doc_id long, text string")
    for table in (docs, docs.limit(0)):
        assert np.isfinite(latent_space(table, inverse_frequencies(table))).all()


def test_passages_of_all_documents_shape_the_space(spark):
    rng = np.random.default_rng(4)
    texts = [[f"w{i}" for i in rng.integers(0, 40, n)] for n in (1, 16, 17, 33, 100, 150)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    numbers = WordNumbers()
    dense = np.zeros((0, FEATURES))
    for t in texts:
        words = numbered(" ".join(t), numbers) & FEATURES - 1
        for start in range(0, len(t), STRIDE):
            dense = np.vstack([dense, np.bincount(words[start:start + PASSAGE], minlength=FEATURES)])
    inverse, together = word_statistics(docs.repartition(3))
    assert np.array_equal(together, dense.T @ dense)
    assert np.allclose(latent_space(docs, inverse), fitted_space(dense.T @ dense, inverse))
