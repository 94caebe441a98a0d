"""Tests that titles sharing a core pass the exact similarity check, wherever they differ."""

from collections import Counter
from itertools import permutations
from random import Random

import pytest

from chartloom.operators.families import title_cores, with_families
from tests.by_hand.merging import matches
from tests.support import (
    make_df,
    group_rows,
    collect_dicts,
    collect_sorted_tuples,
    values,
)


def make_spellings_df(spark, names):
    rows = [(spelling_id, *name) for spelling_id, name in enumerate(names)]
    return make_df(spark, rows, "spelling bigint, track string, artist string")


def find_shared_core_pairs(spark, names, threshold):
    cores = collect_dicts(title_cores(make_spellings_df(spark, names), threshold))
    groups = group_rows(cores, "low_mark", "high_mark").values()
    return {
        pair for rows in groups for pair in permutations({*values(rows, "spelling")}, 2)
    }


def generate_adversarial_names(rng, threshold):
    """Generate title series from small alphabets.

    Suffixes and infixes often repeat part of the prefix.
    """
    names = set()
    for artist in range(400):
        alphabet = rng.choice(
            ["ab", "abc🎵", "abcdefgé ", "abcdefghijklmnopqrstuvwxyz"]
        )

        def make_word(max_length):
            return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

        prefix = make_word(24) + alphabet[0]
        suffix = rng.choice([make_word(24), prefix[rng.randint(0, 3) :] + make_word(3)])
        max_infix_length = int(len(prefix + suffix) * (1 / threshold - 1)) + 1
        infixes = [make_word(max_infix_length) for _ in range(4)]
        infixes += [
            infix
            for size in range(1, max_infix_length + 1)
            for infix in (prefix[:size], suffix[-size:])
        ]
        names |= {(prefix + infix + suffix, str(artist)) for infix in infixes}
    return sorted(names)


@pytest.mark.parametrize("threshold", [0.75, 0.85, 0.95])
def test_titles_with_shared_core_match(spark, threshold):
    names = generate_adversarial_names(Random(1), threshold)
    pairs = find_shared_core_pairs(spark, names, threshold)
    assert len(pairs) > 1000
    assert all(matches(names[left], names[right], threshold) for left, right in pairs)


def test_no_shared_core_when_repeated_substring_prevents_match(spark):
    phrase = "all night long"
    names = [(f"1{phrase}{infix}{phrase}2", "band") for infix in "12"]
    assert not matches(*names)
    assert not find_shared_core_pairs(spark, names, 0.85)


def test_series_forms_one_family_regardless_of_number_position(spark):
    templates = (
        "{} variations on a theme in d",
        "variations on a theme in d, {}",
        "chapter {} - the lord of the flies",
        "symphony no. {} in c minor",
        "三国演义有声小说全集第{}回宴桃园豪杰三结义",
        "the collected lectures on early music, volume {}, as given at a summer school by the sea",
    )
    names = [
        (template.format(number), template)
        for template in templates
        for number in range(90, 190)
    ]
    ungrouped = [
        ("", "band"),
        ("other song", templates[0]),
        (templates[0].format(1), "band"),
    ]
    ungrouped += [
        (f"{'a very long title ' * 12}{number}", "band") for number in range(100)
    ]
    result_df = with_families(make_spellings_df(spark, names + ungrouped), 0.85, 64)
    sizes = Counter(
        family
        for _, family in collect_sorted_tuples(result_df.select("spelling", "family"))
    )
    assert sizes.pop(None) == len(ungrouped) and list(sizes.values()) == [100] * len(
        templates
    )


@pytest.mark.parametrize("count", [0, 63])
def test_no_family_below_minimum_size(spark, count):
    names = [(f"symphony no. {number} in c minor", "band") for number in range(count)]
    assert (
        "family" not in with_families(make_spellings_df(spark, names), 0.85, 64).columns
    )
