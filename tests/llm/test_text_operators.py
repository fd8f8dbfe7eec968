"""Operators on documents against plain Python versions. All texts are made up here."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from campaignlake.llm import near_dedup, repeated_text
from campaignlake.llm.components import components
from campaignlake.llm.line_dedup import drop_common_lines
from campaignlake.llm.mixing import mix_domains
from campaignlake.llm.near_dedup import duplicate_classes, keep_one_of_each, shingles, signature, similarity
from campaignlake.llm.packing import choose_cuts, pack_documents
from campaignlake.llm.quality import repeated_words, text_counts, text_verdict
from campaignlake.llm.queries import DOMAIN_WEIGHTS
from campaignlake.llm.repeated_text import drop_repeated_text
from campaignlake.llm.token_counts import count_tokens, token_count

WORDS = [a + b for a in "bcdfglmnprst" for b in ("ale", "one", "Ite", "ára", "ush.", "漢", "😀x")]
ODD = [(1, None), (2, ""), (3, " \n\n "), (4, "one"), (None, "no id at all"), (5, "a\tb<|endoftext|>c  d e"), (5, "a\tb<|endoftext|>c  d e")]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + pick.choice("      \n") for _ in range(words))


def test_tokens_are_those_of_the_library(documents, tokenizer):
    rows = [*ODD, (6, prose(1, 5000)), (7, "x" * 50_000)]
    library = Tokenizer.from_file(tokenizer)
    want = Counter((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)
    got = count_tokens(documents(rows), tokenizer, limit=100).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 100) for r in got)
    assert count_tokens(documents([]), tokenizer).count() == 0


def test_packed_pieces_hold_every_token_once(documents, tokenizer):
    rows = [(i, t) for i, t in [*ODD[:4], (6, prose(1, 5000)), *[(10 + i, prose(i, 40 * i)) for i in range(30)]]]
    library = Tokenizer.from_file(tokenizer)
    pieces = pack_documents(documents(rows), tokenizer, window=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in rows:
        ids = np.frombuffer(b"".join(p.token_ids for p in sorted(by_doc[doc_id], key=lambda p: p.start)), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
        assert sum(p.length for p in parts) <= 256


def test_cuts_are_the_cheapest():
    """Every way to cut a few places is tried."""
    pick = random.Random(5)
    for _ in range(60):
        places = np.cumsum([pick.randint(1, 7) for _ in range(9)])
        penalties = np.array([pick.choice([0, 4]) for _ in places])

        def cost(cuts, places=places, penalties=penalties):
            lengths = np.diff([0, *cuts])
            if max(lengths) > 12:
                return 10**9
            padding = [min(12 - n, 16 if n & (n - 1) == 0 else 99) for n in lengths]
            return sum(padding) + sum(int(penalties[places.tolist().index(c)]) for c in cuts)

        every = [[int(p) for i, p in enumerate(places[:-1]) if m >> i & 1] + [int(places[-1])] for m in range(256)]
        assert cost(choose_cuts(places, penalties, 12)) == min(map(cost, every))


def test_common_lines_go_and_the_rest_stays(documents):
    rows = [*ODD, *[(i, f"Menu \nline {i}\n  MENU\n\nÉnd {i}") for i in range(10, 14)], (20, "menu\nx")]
    kept = drop_common_lines(documents(rows), documents=5).select("doc.*", "lines.*").collect()
    for r in kept:
        text = next(t for i, t in rows if i == r.doc_id)
        lines = (text or "").split("\n")
        left = [x for x in lines if x.strip().lower() != "menu"]
        assert ((r.text or ""), r.n_lines, r.n_dropped) == ("\n".join(left), len(lines), len(lines) - len(left))
        assert (r.node, r.n_words) == ("x", 1)
    assert len(kept) == len(rows) and drop_common_lines(documents([])).count() == 0


def test_signatures_estimate_weighted_similarity():
    pick = np.random.default_rng(1)
    agree, true = [], []
    for _ in range(150):
        elements = np.unique(pick.integers(0, 2**63, 60, dtype=np.uint64))
        a = pick.integers(1, 9, len(elements))
        b = np.maximum(0, a + pick.integers(-3, 2, len(elements)))
        agree.append((signature(elements, a) == signature(elements[b > 0], b[b > 0])).mean())
        true.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(agree) - np.mean(true)) < 0.012


def test_near_duplicates_share_a_class(documents):
    long = prose(3, 400).split(" ")
    near = [" ".join([*long[:k], "changed", *long[k + 1 :]]) for k in (20, 90, 200, 300)]
    rows = [*ODD, (30, " ".join(long)), *zip((31, 32, 33, 29), near, strict=True), *[(40 + i, prose(50 + i, 100)) for i in range(8)]]
    classes = {(r.doc_id, r.class_id) for r in duplicate_classes(documents(rows)).collect()}
    assert {(i, 29) for i in (29, 30, 31, 32, 33)} | {(40 + i, 40 + i) for i in range(8)} | {(2, 1), (1, 1), (5, 5), (None, None)} <= classes
    kept = keep_one_of_each(documents(rows)).collect()
    assert Counter(r.doc_id for r in kept) == Counter({c for _, c in classes})
    assert duplicate_classes(documents([])).count() == 0
    assert similarity(shingles(near[0]), shingles(near[1])) > 0.8


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 8_000])
def test_classes_of_barely_similar_texts_are_those_of_all_pairs(documents, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    draw, base, texts = random.Random(4), prose(5, 150).split(" "), []
    for i in range(80):
        words = list(base)
        for k in range(draw.randrange(2, 9)):
            words[draw.randrange(len(words))] = f"new{i}x{k}"
        texts.append(" ".join(words))
    bags, expected = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if similarity(bags[i], bags[j]) >= 0.8:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if c == high else c for c in expected]
    assert 3 < len(set(expected)) < 70
    found = duplicate_classes(documents(list(enumerate(texts)))).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(expected))


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {(r.node, r.root) for r in components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_repeated_passages_go(documents):
    passage = prose(9, 60)
    rows = [*ODD, (11, prose(1, 90) + passage), (8, passage[:150] + prose(2, 50)), (12, passage), (13, passage), (9, "ab" * 400), (10, prose(4, 30) + passage[10:140] + "é")]
    check_repeats(rows, drop_repeated_text(documents(rows)))
    assert drop_repeated_text(documents([])).count() == 0


def check_repeats(rows, result):
    """Compares ``result`` with a search through all strings of ``rows``, by id and MD5, null ids last."""
    got = {(r.doc_id, r.n_bytes, r.kept): r for r in result.collect()}
    seen = set()
    texts = {(i is None, i or 0, hashlib.md5((t or "").encode()).digest(), (t or "").encode()) for i, t in rows}
    for no_id, doc_id, _, data in sorted(texts):
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        found = got[None if no_id else doc_id, len(data), kept]
        assert [(s.start, s.end) for s in found.spans] == [m.span() for m in re.finditer(b"\1+", bytes(gone))]


def test_repeats_go_from_texts_that_share_an_id_or_have_none(documents):
    a, b, c = (prose(i, 30) for i in (21, 22, 23))
    rows = [(5, a + b), (5, b + c), (5, "short"), (None, c + a), (None, "x" * 300), (None, "short"), (7, a + a), (9, a + b), (None, b + c)]
    check_repeats(rows, drop_repeated_text(documents(rows)))


def test_no_group_holds_all_contexts_of_a_common_phrase(documents, monkeypatch):
    monkeypatch.setattr(repeated_text, "BATCH", 20_000)
    monkeypatch.setattr(repeated_text, "CROWD", 8, raising=False)
    compared, largest = repeated_text._compared, []

    def watched(candidates):
        groups = candidates.where("share >= 0").groupBy("share").agg(F.sum(F.length("texts")).alias("size"))
        largest.append(groups.agg(F.max("size")).first()[0] or 0)
        return compared(candidates)

    monkeypatch.setattr(repeated_text, "_compared", watched)
    phrase = prose(7, 40)[:90]
    rows = [(i, prose(1000 + i, 40) + phrase + prose(2000 + max(i, 20), 40)) for i in range(400)]
    check_repeats(rows, drop_repeated_text(documents(rows)))
    assert largest[0] < 20_000


def test_passages_far_into_a_long_text_go(documents):
    passage, long = prose(9, 40)[:150], np.random.default_rng(3).bytes(17 << 19).hex()
    rows = [(1, passage), (2, f"{long}{passage}{long[:50]}{passage[:120]}")]
    got = {r.doc_id: r for r in drop_repeated_text(documents(rows)).collect()}
    size = len(passage.encode())
    again = len(long) + size + 50
    assert [(s.start, s.end) for s in got[2].spans] == [(len(long), len(long) + size), (again, again + len(passage[:120].encode()))]


def test_text_counts():
    assert text_counts(None) == text_counts("") == (0, 0, 0, 0, 0)
    assert text_counts("é b#\n é b#\né b#\n\n") == (6, 9, 3, 1, 6)
    assert repeated_words(b"a b c x a b c".split()) == 6
    assert repeated_words(b"a a a a".split()) == 4


def test_quality_keeps_text_like_the_trusted(documents, spark):
    good = [(i, prose(i, 200)) for i in range(40)]
    junk = [(100 + i, re.sub(r"\s", "%%% ", prose(i, 200))) for i in range(10)]
    docs = documents([*ODD, *[(i + 1000, t) for i, t in good], *junk])
    labels = spark.createDataFrame([(1000 + i, 1, 0) for i in range(20)] + [(100, 0, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in docs.where(text_verdict(docs, labels)["kept"]).collect()}
    assert kept == {1000 + i for i, _ in good}
    assert docs.where(text_verdict(docs, labels.limit(0))["base_failed"]).count() == len(ODD)


@pytest.mark.parametrize("weights", [(0.9, 0.1)])
def test_mixing_meets_targets(documents, spark, tokenizer, weights):
    rows = [(i, prose(i, 100)) for i in range(60)] + [(100 + i, re.sub(r"\w+", "zork", prose(i, 100))) for i in range(60)] + ODD
    labels = spark.createDataFrame([(i, 0) for i in range(30)] + [(100 + i, 1) for i in range(30)], "doc_id long, domain int")
    mixed = mix_domains(documents(rows), labels, weights, tokenizer)
    found = {r.doc_id: r for r in mixed.select("doc.doc_id", "rate", "copies").collect()}
    assert min(found[i].rate for i in range(60)) > 0.9 and max(found[100 + i].rate for i in range(60)) < 0.9
    used = mixed.select("posterior", "rate", token_count(spark, "doc.text", tokenizer).alias("n_tokens")).collect()
    before = sum(np.array(r.posterior) * r.n_tokens for r in used)
    after = sum(np.array(r.posterior) * r.n_tokens * r.rate for r in used)
    assert after == pytest.approx([before[0], before[0] * weights[1] / weights[0]], rel=0.02)
    alone = mix_domains(documents(rows), labels.where("domain = 0"), weights, tokenizer)
    assert alone.where(F.col("rate") != 1).count() == 0


def test_scarce_domains_are_repeated(documents, spark, tokenizer):
    rows = [(i, prose(i, 100)) for i in range(60)] + [(100 + i, re.sub(r"\w+", "zork", prose(i, 100))) for i in range(20)]
    labels = spark.createDataFrame([(i, int(i >= 100)) for i, _ in rows if i % 2], "doc_id long, domain int")
    mixed = mix_domains(documents(rows), labels, (0.6, 0.4), tokenizer)
    used = mixed.select("posterior", "rate", token_count(spark, "doc.text", tokenizer).alias("n_tokens")).collect()
    good, scarce = sum(np.array(r.posterior) * r.n_tokens * r.rate for r in used)
    assert scarce / good == pytest.approx(0.4 / 0.6, rel=0.02)


@pytest.mark.parametrize("repeat", [True, False])
def test_toxic_texts_go_even_if_few(documents, spark, tokenizer, repeat):
    """Half of the documents have labels; the others are judged like them. The word for toxic text is made up."""
    rows = [(i, prose(i, 100)) for i in range(300)] + [(1000 + i, re.sub(r"\w+", "zork", prose(i, 60))) for i in range(8)]
    labels = spark.createDataFrame([(i, 2 * int(i >= 1000)) for i, _ in rows if i % 2], "doc_id long, domain int")
    mixed = mix_domains(documents(rows), labels, DOMAIN_WEIGHTS, tokenizer, repeat)
    rates = {r.doc_id: r.rate for r in mixed.select("doc.doc_id", "rate").collect()}
    assert max(rates[i] for i in rates if i >= 1000) < 0.01
    assert min(rates[i] for i in rates if i < 1000) > 0.95


def test_digests_are_stable():
    assert hashlib.sha256(shingles("a b c d e f")[0].tobytes()).hexdigest() == hashlib.sha256(shingles("A  b c\nd e F")[0].tobytes()).hexdigest()


def test_short_texts_of_one_template_are_compared_in_bounded_blocks(documents, monkeypatch):
    """Texts that are 0.77 similar share bands without being duplicates."""
    compare, most = near_dedup.links_between, 3 * near_dedup.MOST_TEXTS

    def bounded(texts, *rest):
        if len(texts) > most:
            raise MemoryError(f"{len(texts)} texts in a block")
        return compare(texts, *rest)

    monkeypatch.setattr(near_dedup, "links_between", bounded)
    template = " ".join("abcdefghijklmnopqrstuvwx")
    rows = [(i, f"{template} {i} {i + 1}a {i}b") for i in range(5000)] + [(6000, f"{template} 7 8a 7c")]
    found = {r.doc_id: r.class_id for r in duplicate_classes(documents(rows)).collect()}
    assert found == {i: 7 if i == 6000 else i for i, _ in rows}
