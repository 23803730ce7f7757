"""Tests for per-round boosting overhead, using synthetic data."""

import pickle

from pyspark import cloudpickle
from wardlight.session import CachedPickleFunction


def test_cached_pickle_function_is_serialised_once():
    offsets = [1]
    function = CachedPickleFunction(lambda x: x + sum(offsets))
    offsets.append(10)
    assert pickle.loads(cloudpickle.dumps(function))(2) == 3
