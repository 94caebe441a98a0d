"""Test that the similarity function finds difflib's matching blocks in far fewer steps."""

import sys
from difflib import SequenceMatcher
from random import Random
from string import printable

import pytest

from chartloom.functions.similarity import _similarity_ratios
from tests.test_similarity_join import titles


@pytest.mark.parametrize("letters", ["ab", "abcde 🎵", "aaaaaa     \0\1" + printable])
@pytest.mark.parametrize("length", [0, 3, 12, 30, 199, 200, 300])
def test_ratios_match_difflib_for_ties_and_frequent_characters(letters, length):
    rng = Random(length)
    for _ in range(20):
        text, unrelated = ("".join(rng.choices(letters, k=length)) for _ in range(2))
        edited = "".join(rng.choice([char] * 9 + ["", char + "a"]) for char in text)
        left_texts, right_texts = [text, edited, unrelated, ""], [
            edited,
            text,
            text,
            text,
        ]
        expected = [
            SequenceMatcher(None, *pair).ratio()
            for pair in zip(left_texts, right_texts)
        ]
        assert _similarity_ratios(left_texts, right_texts, 0.0) == expected


def test_scoring_single_typo_takes_few_steps_per_character():
    (title,) = titles(Random(1), [180])
    trace_events, previous_tracer = [], sys.gettrace()

    def record_event(_frame, event, _arg):
        trace_events.append(event)
        return record_event

    sys.settrace(record_event)
    try:
        ratios = _similarity_ratios([title], [title[:90] + title[91:]], 0.85)
    finally:
        sys.settrace(previous_tracer)
    assert ratios == [2 * 179 / 359]
    assert len(trace_events) < 20 * len(title)
