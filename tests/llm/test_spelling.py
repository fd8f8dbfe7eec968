"""Spelling variants against a search through all pairs of words. All texts are made up here."""

import random
import re
from collections import Counter

import pytest

from campaignlake.llm.spelling import followed, spelling_variants


def edits(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character makes two different words equal."""
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[start + 1 :] == b[start + 1 :] if len(a) == len(b) else a[start:] == b[start + 1 :])


def variants(texts):
    runs = re.findall("[A-Za-zÀ-ÿ]+", "\n".join(t or "" for t in texts))
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), r) for r in runs)
    words = {w: n for w, n in counts.items() if len(w) > 4 and n > 2}
    near = {w: [v for v in words if edits(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("most_bytes", [16 << 20, 200])
def test_variants_are_those_of_all_pairs(spark, documents, most_bytes):
    pick = random.Random(3)
    words = ["abcde", "aabbcc", "ÿbcdef", "Élanée", "straße", "w" * 3000, "w" * 2999, "oneÀtwo"]
    words += ["".join(pick.choice("abÉ") for _ in range(pick.randint(4, 8))) for _ in range(150)]
    texts = [" ".join(pick.choice(words) + pick.choice(["", "", ",", "漢", "'s", "😀", "×"]) for _ in range(60)) for _ in range(40)]
    texts += [None, "", "  \n", texts[0], "abcde " * 500, "abcdef " * 100, "abcdefg " * 50, "abcdefgh " * 10]
    found = spelling_variants(documents(list(enumerate(texts))), most_bytes=most_bytes).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == variants(texts)


def test_no_words(documents):
    assert spelling_variants(documents([])).count() == 0
    assert spelling_variants(documents([(1, None), (2, "one two")])).count() == 0


def test_long_chains_lead_to_their_end(spark):
    forms = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(21)], "word string, form string")
    assert {tuple(r) for r in followed(forms).collect()} == {(f"w{i}", "w21") for i in range(21)}
