"""Test that model serialization round trips are bit-exact."""

from __future__ import annotations

import pytest

from tickloom.llm.model_files import load_ranker, load_tagger, save_model
from tickloom.llm.quality_ranker import Ranker
from tickloom.llm.tagger import train_tagger


def test_tagger_round_trip(spark, tmp_path):
    path = str(tmp_path / "models" / "tagger.json")
    tagger = train_tagger([(b"see badge 1234567 now", [("badge", 10, 17)])], steps=3)
    save_model(spark, tagger, path)
    loaded = load_tagger(spark, path)
    assert loaded.kinds == ("badge",)
    for actual, expected in zip(
        loaded.network.weights, tagger.network.weights, strict=True
    ):
        assert (actual.shape, actual.tobytes()) == (expected.shape, expected.tobytes())


def test_ranker_round_trip_rejects_overwrite_and_wrong_model_type(spark, tmp_path):
    path = str(tmp_path / "ranker.json")
    ranker = Ranker((0.1, -1 / 3), 2.5)
    save_model(spark, ranker, path)
    with pytest.raises(FileExistsError):
        save_model(spark, Ranker(), path)
    with pytest.raises(ValueError, match="holds no tagger"):
        load_tagger(spark, path)
    assert load_ranker(spark, path) == ranker
