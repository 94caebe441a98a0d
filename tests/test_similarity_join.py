"""Test the similarity join against a brute-force pairwise comparison."""

from collections import Counter
from difflib import SequenceMatcher
from itertools import permutations, product
from random import Random
from string import ascii_lowercase

import pytest

from chartloom.functions.sketches import compute_sketch_keys
from chartloom.operators.long_texts import GramIndex
from chartloom.operators.near_texts import TextIndex
from chartloom.operators.search import Search
from chartloom.operators.similarity_join import (
    find_similar_across,
    find_similar_spellings,
)
from chartloom.queries.matching import APPROXIMATE_RECALL, approx_duplicate_pairs
from tests.by_hand import cleaning
from tests.by_hand.merging import matches
from tests.support import Tables, make_df, collect_dicts, collect_sorted_tuples

NAME_SCHEMA = "track string, artist string"

# Number of characters (inserted, deleted) at a single position.
EDITS = [(1, 0), (0, 1), (1, 1), (4, 0)]


def spellings(seed):
    """Generate groups of variants near each threshold. Half share one artist; some are long."""
    rng = Random(seed)

    def random_text(length):
        return "".join(rng.choices("aabcde 🎵é", k=length))

    def mutate(text):
        for _ in range(rng.randint(0, 1 + len(text) // 4)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + random_text(rng.choice([0, 1, 1, 3]))
                + text[position + rng.choice([0, 1, 1, 3]) :]
            )
        return text or "a"

    variants = set()
    for length in [*range(1, 24), 40, 55, 60, 64, 70, 205]:
        track, artist = random_text(length), random_text(rng.choice([2, 9, 20, 63]))
        variants |= {(mutate(track), "various artists") for _ in range(6)}
        variants |= {
            (track + random_text(extra), "various artist")
            for extra in (0, length * 6 // 17, length // 2)
        }
        variants |= {
            (rng.choice([track, mutate(track)]), mutate(artist)) for _ in range(7)
        }
    return sorted(variants)


@pytest.mark.parametrize(
    "seed, search",
    [
        (1, Search(0.85)),
        (2, Search(0.8)),
        (3, Search(0.6, crowded_block=0)),
        (4, Search(0.95)),
        (1, Search(0.85, crowded_block=0)),
        (2, Search(0.8, crowded_block=0)),
        (4, Search(0.95, crowded_block=0)),
        (5, Search(0.85, broadcast_bytes=0, crowded_block=0)),
        (6, Search(0.85, broadcast_bytes=0, texts_per_tile=2, few_long_texts=0)),
        (8, Search(0.85, few_long_texts=0)),
        (9, Search(0.8, few_long_texts=0)),
        (10, Search(0.6, few_long_texts=0)),
    ],
)
def test_self_join_matches_brute_force(spark, seed, search):
    rows = spellings(seed)
    expected = [
        (*left, *right)
        for left, right in permutations(rows, 2)
        if matches(left, right, search.threshold)
    ]
    assert len(expected) > 20
    assert (
        collect_sorted_tuples(
            find_similar_spellings(make_df(spark, rows, NAME_SCHEMA), search).select(
                "first.*", "second.*"
            )
        )
        == expected
    )


def test_distinct_spellings_do_not_match_at_threshold_one(spark):
    assert find_similar_spellings(
        make_df(spark, spellings(1), NAME_SCHEMA), Search(1.0)
    ).isEmpty()


@pytest.mark.parametrize(
    "search",
    [
        Search(0.85),
        Search(0.85, few_long_texts=0, crowded_block=0),
        Search(0.8, broadcast_bytes=0, texts_per_tile=2),
    ],
)
def test_two_table_join_includes_exact_matches(spark, search):
    rows = spellings(7)
    left_rows, right_rows = rows[::2], rows[::3]
    expected = [
        (*left, *right)
        for left, right in product(left_rows, right_rows)
        if matches(left, right, search.threshold)
    ]
    pairs_df = find_similar_across(
        make_df(spark, left_rows, NAME_SCHEMA),
        make_df(spark, right_rows, NAME_SCHEMA),
        search,
    )
    assert collect_sorted_tuples(pairs_df.select("first.*", "second.*")) == expected


def test_approximate_search_has_high_recall_and_no_false_positives(
    spark, samples, odd_dir
):
    for data_dir in (odd_dir, str(samples / "sf0.01")):
        actual = collect_dicts(approx_duplicate_pairs(spark, data_dir))
        exact = {
            (pair["id1"], pair["id2"]): pair
            for pair in cleaning.fuzzy_duplicate_pairs(Tables.read(data_dir))
        }
        assert all(
            pair.items() <= exact[pair["id1"], pair["id2"]].items() for pair in actual
        )
        assert (
            len(actual)
            == len({(pair["id1"], pair["id2"]) for pair in actual})
            >= 0.95 * len(exact)
        )


def titles(rng, lengths):
    """Generate unrelated titles of the given lengths from a shared vocabulary."""
    words = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8))) for _ in range(2000)
    ]
    return [" ".join(rng.choices(words, k=length))[:length] for length in lengths]


def build_text_index(spark, texts):
    entries_df = make_df(
        spark, [(text,) for text in set(texts)], "track string"
    ).selectExpr(
        "struct(track) as item", "0 as block", "false as small_block", "true as crowded"
    )
    return TextIndex(entries_df, "track", Search(0.85))


@pytest.mark.parametrize("length", [100, 200])
def test_unrelated_long_titles_produce_few_candidates(spark, length):
    candidates_df = build_text_index(
        spark, titles(Random(length), [length] * 2000)
    ).pairs()
    assert candidates_df.count() < 0.01 * 2000 * 1999 / 2


def test_unrelated_names_have_few_bucket_collisions(spark):
    rng = Random(1)
    names = titles(rng, rng.choices(range(8, 65), k=2000))
    assert build_text_index(spark, names).chance_meetings() < 0.002 * 2000 * 1999 / 2


@pytest.mark.parametrize(
    "recall, least_found", [(1.0, 1.0), (APPROXIMATE_RECALL, 0.95)]
)
def test_finds_near_threshold_pairs_across_title_lengths(spark, recall, least_found):
    rng, expected = Random(2), set()
    for title in titles(rng, rng.choices(range(40, 251), k=400)):
        variant = title
        target_ratio = rng.uniform(0.85, 0.92)
        while (ratio := SequenceMatcher(None, title, variant).ratio()) > target_ratio:
            position, (num_inserted, num_deleted) = rng.randrange(
                len(variant)
            ), rng.choice(EDITS)
            inserted = "".join(rng.choices(ascii_lowercase, k=num_inserted))
            variant = variant[:position] + inserted + variant[position + num_deleted :]
        if ratio >= 0.85:
            expected.add((title, variant))
    df = make_df(
        spark,
        [(track, "various artists") for pair in expected for track in pair],
        NAME_SCHEMA,
    )
    pairs_df = find_similar_spellings(df, Search(0.85, recall)).select(
        "first.track", "second.track"
    )
    assert (
        len(expected & set(collect_sorted_tuples(pairs_df)))
        >= least_found * len(expected)
        > 200
    )


def insert_after_every_third(text, make_insertion):
    return "".join(
        char + make_insertion(char) * (i % 3 == 2) for i, char in enumerate(text)
    )


@pytest.mark.parametrize("recall", [1.0, APPROXIMATE_RECALL])
def test_matches_titles_with_space_after_every_third_letter(spark, recall):
    rng = Random(3)
    base_titles = [
        "".join(rng.choices(ascii_lowercase, k=length)) for length in [48, 96] * 100
    ]
    expected = {
        (title, insert_after_every_third(title, lambda _: " ")) for title in base_titles
    }
    df = make_df(
        spark,
        [(track, "various artists") for pair in expected for track in pair],
        NAME_SCHEMA,
    )
    pairs_df = find_similar_spellings(df, Search(0.85, recall)).select(
        "first.track", "second.track"
    )
    assert expected <= set(collect_sorted_tuples(pairs_df))


@pytest.mark.parametrize("length", [3, 7, 9, 12, 24, 48, 147])
def test_sketch_keys_overlap_across_edit_patterns(length):
    rng = Random(length)

    def random_letters(count):
        return "".join(rng.choices(ascii_lowercase, k=count))

    edit_patterns = (
        lambda text: insert_after_every_third(text, lambda _: random_letters(1)),
        lambda text: insert_after_every_third(text, lambda char: char),
        lambda text: "".join(
            random_letters(1) if i % 7 == 6 else char for i, char in enumerate(text)
        ),
        lambda text: random_letters(length // 6) + text + random_letters(length // 6),
    )
    for edit in edit_patterns:
        texts = [random_letters(length) for _ in range(500)]
        sides = texts, list(map(edit, texts))
        sketches = (
            compute_sketch_keys(side, 0.85, APPROXIMATE_RECALL) for side in sides
        )
        assert sum(
            bool({*left} & {*right}) for left, right in zip(*sketches)
        ) >= 0.95 * len(texts)


def test_sketch_keys_are_batch_independent_and_rarely_collide():
    rng = Random(4)
    texts = titles(rng, rng.choices(range(15, 200), k=2000))
    sketches = compute_sketch_keys(texts + [""], 0.85, APPROXIMATE_RECALL)
    assert sketches[7:9] == compute_sketch_keys(texts[7:9], 0.85, APPROXIMATE_RECALL)
    bucket_sizes = Counter(key for keys in sketches for key in keys)
    assert (
        sum(size * (size - 1) for size in bucket_sizes.values()) < 0.005 * 2000 * 1999
    )


def test_unrelated_long_titles_have_few_bucket_collisions(spark):
    rng = Random(5)
    texts = ["".join(rng.choices(ascii_lowercase, k=100)) for _ in range(1000)]
    assert build_text_index(spark, texts).chance_meetings() < 0.01 * 1000 * 999


def test_matches_long_titles_with_repeated_substrings(spark):
    patterns = product(("a", "la ", "nana hey "), (66, 80, 90))
    tracks = [substring * (length // len(substring)) for substring, length in patterns]
    rows = [(track, "band") for track in tracks + titles(Random(6), [20] * 40)]
    pairs_df = find_similar_spellings(
        make_df(spark, rows, NAME_SCHEMA), Search(0.85, few_long_texts=0)
    )
    expected = [
        (*left, *right) for left, right in permutations(rows, 2) if matches(left, right)
    ]
    assert (
        collect_sorted_tuples(pairs_df.select("first.*", "second.*"))
        == sorted(expected)
        != []
    )


def test_join_prunes_spurious_collisions_between_long_titles(spark):
    rows = list(enumerate(titles(Random(7), [100] * 2000)))
    texts_df = make_df(spark, rows, "item bigint, text string").selectExpr(
        "*", "0 as block", "length(text) as length", "false as guest"
    )
    assert GramIndex(texts_df, Search(0.85)).hopeful_meetings(texts_df).count() < len(
        rows
    )


def test_matches_long_titles_when_character_counts_reflect_every_deletion(spark):
    rng = Random(8)
    base_titles = [
        "".join(rng.choices("abcdefghijklm", k=17 * factor)) for factor in range(4, 9)
    ]
    expected = {(title, title + "nopqrs" * (len(title) // 17)) for title in base_titles}
    tracks = [track for pair in expected for track in pair] + titles(rng, [20] * 40)
    df = make_df(spark, [(track, "band") for track in tracks], NAME_SCHEMA)
    pairs_df = find_similar_spellings(df, Search(0.85, few_long_texts=0)).filter(
        "track_similarity = 0.85"
    )
    assert expected <= set(
        collect_sorted_tuples(pairs_df.select("first.track", "second.track"))
    )


def test_title_from_small_artist_block_is_sketched_when_probing_large_block(spark):
    tracks = titles(Random(9), [30] * 50)
    rows = [(track, "various artists") for track in tracks]
    rows += [
        (f"{tracks[0]}!", "various artist"),
        (tracks[1], "the band"),
        (tracks[1], "the bands"),
    ]
    pairs_df = find_similar_spellings(
        make_df(spark, rows, NAME_SCHEMA), Search(0.85, APPROXIMATE_RECALL)
    )
    expected = [
        (*left, *right) for left, right in permutations(rows, 2) if matches(left, right)
    ]
    assert (
        collect_sorted_tuples(pairs_df.select("first.*", "second.*"))
        == sorted(expected)
        and len(expected) == 4
    )
