"""Tests for secret detection by pattern and by learned format. All credentials are synthetic test data."""

import random
import re
import string

import numpy as np
import pytest
from refrain.llm.credentials.automata import infer_automaton
from tests.llm.corpus import prose, table

EXAMPLE_SCHEMA = "label string, value string"
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}


def generate_vendor_key(rng):
    return "zq_" + "".join(rng.choices(string.ascii_letters + string.digits, k=28))


def compute_expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_compatible_states_merge_into_a_loop():
    rng = random.Random(1)
    automaton = infer_automaton(
        b"Z-" + b"7x" * int(rng.expovariate(0.4)) for _ in range(2_000)
    )

    def log_likelihood(text):
        return automaton.log_likelihoods(
            np.frombuffer(text, np.uint8), np.array([0]), np.array([len(text)])
        )[0]

    assert len(automaton.target) <= 8
    assert log_likelihood(b"Z-" + b"7x" * 60) > log_likelihood(b"Z-" + b"x7" * 60) + 50
