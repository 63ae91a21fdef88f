"""How many changed benchmark items are found, against the exact edit distance."""

import random

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import leaks
from orderlens.llm.arrays import blocks

WORDS = [f"w{i}" for i in range(3000)]


def distance_to_prefix(one, two):
    row = list(range(len(two) + 1))
    for i, x in enumerate(one, 1):
        new = [i]
        for j, y in enumerate(two, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row)


def test_edit_distance():
    draw = random.Random(1)
    for _ in range(300):
        one = [draw.randint(0, 5) for _ in range(draw.randint(1, 90))]
        two = [draw.randint(0, 5) for _ in range(draw.randint(0, 90))]
        assert leaks.edit_distance(leaks.word_places(np.array(one)), len(one), two) == distance_to_prefix(one, two)


def test_many_edit_distances_at_once():
    draw = random.Random(2)
    pairs = [[[draw.randint(0, 5) for _ in range(draw.randint(1, most))] for most in (64, 76)] for _ in range(300)]
    pairs.append([list(range(64)), list(range(64))])
    width = np.array([len(two) for _, two in pairs])
    equal = np.zeros((width.max(), len(pairs)), dtype=np.uint64)
    for i, (one, two) in enumerate(pairs):
        places = leaks.word_places(np.array(one))
        equal[: len(two), i] = [places.get(word, 0) for word in two]
    got = leaks.edit_distances(equal, width, np.array([len(one) for one, _ in pairs]))
    assert got.tolist() == [distance_to_prefix(one, two) for one, two in pairs]


def changed(draw, words, times):
    words = list(words)
    for _ in range(times):
        at = draw.randrange(len(words))
        words[at : at + draw.choice([0, 1, 1])] = draw.choice([[], [draw.choice(WORDS)]])
    return words


@pytest.mark.parametrize("share", [0.1, 0.2])
@pytest.mark.parametrize("length", [8, 19, 30, 59, 120, 250])
def test_nine_in_ten_changed_items_are_found(length, share):
    draw = random.Random(length)
    items = [[draw.choice(WORDS) for _ in range(length)] for _ in range(100)]
    around = [draw.choice(WORDS) for _ in range(40)]
    texts = [changed(draw, item, int(length * share)) for item in items]
    wanted = {i for i, (item, text) in enumerate(zip(items, texts)) if distance_to_prefix(item, text + around) <= length * leaks.DISTANCE}
    filed = leaks.file_items([" ".join(item) for item in items])
    found = set()
    for block in blocks(pa.array([" ".join(around + text + around) for text in texts])):
        found |= {item for text, item, _, _ in leaks.matches(block, filed, leaks.DISTANCE) if text + block.first == item}
    assert len(found & wanted) >= 0.9 * len(wanted)


def test_short_items_are_found_word_for_word():
    filed = leaks.file_items(["Red door!", "blue", "", "one two three four five"])
    texts = ["a red, door", "red", "door. Blue", "one two three for five", None, "red door red DOOR"]
    found = [hit for block in blocks(pa.array(texts)) for hit in leaks.matches(block, filed, leaks.DISTANCE)]
    assert found == [(0, 0, 1, 0), (2, 1, 1, 0), (5, 0, 0, 0)]
