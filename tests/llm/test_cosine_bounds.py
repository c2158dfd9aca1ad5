"""The pairs that the bounds of cosines leave open, against all products in double precision."""

import numpy as np
import pytest

from latewing.llm import embedding_dedup


@pytest.mark.parametrize("dims", [1, 7, 9, 40, 300])
@pytest.mark.parametrize("noise", [0.01, 0.2, 3.0])
@pytest.mark.parametrize("sparse_share", [0.0, 0.005, 1.0])
def test_no_similar_pair_is_left_out(monkeypatch, dims, noise, sparse_share):
    monkeypatch.setattr(embedding_dedup, "SPARSE_SHARE", sparse_share)
    rng = np.random.default_rng(dims)
    vectors = rng.normal(size=dims) + noise * rng.normal(size=(90, dims))
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    a, b = units[:50], units[50:]
    (left, _), (_, right) = embedding_dedup.bound_steps(a), embedding_dedup.bound_steps(b)
    for threshold in (0.5, 0.95, 1.0):
        found = set(zip(*(x.tolist() for x in embedding_dedup.similar_pairs(left, right, threshold))))
        cosines = a @ b.T
        assert set(zip(*(x.tolist() for x in np.nonzero(cosines >= threshold)))) <= found
        if sparse_share == 0:  # all dimensions are added up, unless no pair is open before
            assert all(cosines[pair] >= threshold - 1e-3 for pair in found)
