"""Tests that jobs with no SQL equivalent return no rows or raise a clear error on empty input."""

import pytest

from hyphae.plans import (
    training,
)


def test_training_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no rows to train on"):
        training.train_boosted_report(spark, empty_dir)
