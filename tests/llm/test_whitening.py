import math
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from airside.llm import queries
from airside.llm.whitening import Whitening, fit_whitening, whiten
from tests.llm.texts import EMBEDDINGS_SCHEMA
from tests.support.compare import as_tuples

INVALID_EMBEDDINGS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan]),
    (-4, [math.inf]),
    (-5, [-math.inf]),
]


def quantised(vector):
    return tuple(math.floor(256 * float(np.float32(entry))) for entry in vector)


def exact_covariance(vectors):
    """Compute the population covariance of the distinct vectors using rational arithmetic."""
    distinct = np.array(sorted(set(vectors)), object)
    centred = distinct - distinct.sum(axis=0) * Fraction(1, len(distinct))
    return (centred.T @ centred / len(distinct)).astype(float)


@pytest.mark.parametrize(("mean", "spread"), [(0, 1), (30_000, 0.02), (0, 1e16)])
def test_covariance_is_exact_for_large_mean_or_spread(
    frame, many_partitions, mean, spread
):
    vectors = (
        mean + spread * np.random.default_rng(1).uniform(-1, 1, (5000, 3))
    ).tolist()
    model = fit_whitening(frame(enumerate(vectors), EMBEDDINGS_SCHEMA))
    assert (model.covariance == exact_covariance(map(quantised, vectors))).all()


def test_whitening_yields_identity_covariance_and_drops_zero_variance_components(frame):
    pairs = np.random.default_rng(2).integers(-99, 99, (400, 2)).tolist()
    df = frame(
        [(0, [a, b, a + b, 7]) for a, b in set(map(tuple, pairs))], EMBEDDINGS_SCHEMA
    )
    model = fit_whitening(df)
    whitened = np.array(whiten(df, model).toArrow()["whitened"].to_pylist())
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(2), abs=1e-9)
    assert model.identity_error < 1e-9 and model.explained.sum() == pytest.approx(1)


@pytest.mark.parametrize("count", [0, 1, 50])
def test_reloaded_model_whitens_held_out_vectors_identically(
    spark, frame, tmp_path, count
):
    vectors = (1e15 * np.random.default_rng(3).uniform(0, 9, (60, 4))).tolist()
    model = fit_whitening(
        frame(enumerate(vectors[:count]), EMBEDDINGS_SCHEMA), components=3
    )
    held_out_df = frame(enumerate(vectors[count:]), EMBEDDINGS_SCHEMA)
    path = str(tmp_path / "model.json")
    with pytest.raises(FileNotFoundError):
        Whitening.load(spark, path)
    model.save(spark, path)
    loaded = Whitening.load(spark, path)
    assert loaded.centre == model.centre and np.array_equal(
        loaded.covariance, model.covariance
    )
    assert sorted(as_tuples(whiten(held_out_df, loaded))) == sorted(
        as_tuples(whiten(held_out_df, model))
    )
    with pytest.raises(FileExistsError):
        model.save(spark, path)
