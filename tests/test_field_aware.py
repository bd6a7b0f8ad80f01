"""Tests for the field-aware factorization machine."""

import itertools
import math
import random

import numpy as np
import pytest

from funnelcast.models import kernels
from funnelcast.operators.skew import BROADCAST_BYTES_SETTING
from tests.support import settings

FIELDS = ("left", "right", "noise")
SCHEMA = "userid bigint, ordertype int, left string, right string, noise string"


def test_gradients_match_finite_differences():
    pair_factors = np.random.default_rng(6).normal(size=(2, 2, 3, 4))
    user_counts = np.array([5, 1])
    positive_counts = np.array([2, 1])
    gradients = kernels.field_aware_gradients(
        pair_factors, 3, user_counts, positive_counts, l2=0
    )
    for index in np.ndindex(pair_factors.shape):
        perturbation = np.zeros_like(pair_factors)
        perturbation[index] = 1e-6
        margins = np.array(
            [
                kernels.field_aware_margins(pair_factors + delta, 3)
                for delta in (perturbation, -perturbation)
            ]
        )
        loss_plus, loss_minus = kernels.log_loss(margins, user_counts, positive_counts)
        assert gradients[index] == pytest.approx(
            (loss_plus - loss_minus).sum() / 2e-6, abs=1e-6
        )
