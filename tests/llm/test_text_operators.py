"""Text operators against brute force, exact round trips and held-out rows, on small invented texts."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlens.llm import byte_bpe, identifiers, language, licenses, mixing, near_copies, quality

ODD_TEXTS = [None, "", " \n\t", "!?", "a", "é" * 3, "word " * 30_000, "x" * 200_000, "same text here", "same text here"]


def odd_rows(spark):
    """Nulls, empty, huge and repeated texts, and columns named like the operators' own."""
    rows = [(i, t, None if i % 3 else "s", "extra", 1) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids string, size int")


def invented(words, n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return byte_bpe.parse_ranks(f.read())


def test_byte_bpe_equals_rank_encoding_and_decodes_to_the_text(spark, vocabulary):
    import tiktoken

    ranks = {piece: i for i, piece in enumerate(vocabulary)}
    reference = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    texts = ["".join(chr(rng.choice([32, 10, 39, rng.randrange(33, 127), rng.randrange(160, 0x3000), 0x1F600])) for _ in range(300)) for _ in range(40)]
    docs = odd_rows(spark).unionByName(spark.createDataFrame([(t,) for t in texts], "text string"), allowMissingColumns=True)
    rows = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(ODD_TEXTS) + 2 + len(texts)
    for r in rows:
        assert r.ids == reference.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_language_is_right_on_texts_not_learned_from(spark):
    words = {"aa": ["the", "thing", "with", "heath"], "bb": ["und", "schein", "keit", "zu"], "cc": ["où", "être", "le", "eaux"]}
    rows = [(i, invented(words[k], 30, i), k) for i, k in enumerate(list(words) * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 60"))
    found = language.identify(docs.where("doc_id >= 60"), model).collect()
    assert all(r.language.lang == r.lang and not r.language.rejected and r.language.score > 0.5 for r in found)
    foreign = spark.createDataFrame([("нет такого языка здесь совсем",), ("12 34",), (None,)], "text string")
    far, digits, null = language.identify(foreign, model).collect()
    assert far.language.rejected
    assert digits.language.lang == null.language.lang == "und"
    assert language.identify(odd_rows(spark), model).count() == len(ODD_TEXTS) + 2
    nothing = language.fit(docs.limit(0))
    assert language.identify(docs.limit(1), nothing).first().language.rejected


def test_long_texts_of_an_unlearned_language_are_rejected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null and text is not null")
    model = language.fit(docs.where("lang != 'es' and doc_id % 4 != 0"))
    asked = docs.where("lang = 'es' and length(text) >= 200 or lang != 'es' and doc_id % 4 = 0")
    rejected = {True: [], False: []}
    for r in language.identify(asked, model).select("lang", "language.rejected").collect():
        rejected[r.lang == "es"].append(r.rejected)
    assert len(rejected[True]) > 50 and sum(rejected[True]) >= 0.95 * len(rejected[True])
    assert len(rejected[False]) > 150 and sum(rejected[False]) <= 0.05 * len(rejected[False])


def test_quality_separates_held_out_labels(spark):
    good, bad = ["river", "stone", "garden", "winter"], ["$$$", "CLICK", "!!!", "win###"]
    rows = [(i, invented(bad if i % 3 == 0 else good, 60, i), int(i % 3 != 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(docs.drop("quality"), docs.where("doc_id < 160").select("doc_id", "quality"))
    scored = quality.score(docs.where("doc_id >= 160"), model).collect()
    assert sum((r.score >= 0.7) == r.quality for r in scored) >= 0.95 * len(scored)
    assert all(0 <= r.score <= 1 for r in quality.score(odd_rows(spark), model).collect())
    without = quality.fit(docs.drop("quality"), docs.select("doc_id", "quality").limit(0))
    assert quality.score(docs.limit(1), without).first().score == pytest.approx(0.5)


def shared_targets(sizes, weights=(5, 2, 1)):
    """Targets by sharing out what is left over, again and again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and open_:
        share = left / sum(weight[s] for s in open_)
        left = 0.0
        for s in list(open_):
            target[s] += share * weight[s]
            if target[s] >= 3 * sizes[s]:
                left += target[s] - 3 * sizes[s]
                target[s] = 3 * sizes[s]
                open_.discard(s)
    return target


def test_mix_reaches_its_targets_and_reruns_agree(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(0, 60), rng.choice(["a", "b", "c", "é", "Z", None] + ["hot"] * 6)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    options = dict(block_words=200, shard_words=1500)
    plan = mixing.plan_mix(docs, **options).collect()
    assert sorted(plan) == sorted(mixing.plan_mix(docs.orderBy(F.rand()), **options).collect())
    source, sizes, taken = dict((i, s) for i, _, s in rows), {}, {}
    for r in plan:
        s = source[r.doc_id]
        sizes[s], taken[s] = sizes.get(s, 0) + r.size, taken.get(s, 0) + r.taken
        assert r.taken <= 3 * r.size
        assert r.taken == sum(d.words for d in r.draws) and all(d.shard is not None for d in r.draws)
    target = shared_targets(sizes)
    for r in plan:
        assert r.target == pytest.approx(target[source[r.doc_id]])
        assert r.source_size == sizes[source[r.doc_id]]
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    mixed = mixing.mix(docs, **options).groupBy("source").agg(F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("n"))
    assert {r.source: r.n for r in mixed.collect()} == taken
    shards = {d.shard for r in plan for d in r.draws}
    assert shards == set(range(max(shards) + 1)) and len(shards) > 5


def test_mix_of_odd_and_no_rows(spark):
    assert mixing.plan_mix(odd_rows(spark)).count() == len(ODD_TEXTS) + 2
    assert mixing.plan_mix(odd_rows(spark).limit(0)).count() == 0
    assert set(odd_rows(spark).columns) < set(mixing.mix(odd_rows(spark)).columns)


def test_license_notices_with_changes_and_spans(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    full = licenses.license_templates()["MIT"][-1].rstrip("\n.").replace("without restriction", "with no restriction")
    texts = ["Où? Released under the MIT License. End", f"x {full} y", mit, "released under a pine tree", *ODD_TEXTS]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    short, long, cut, none, *odd = [r.notices for r in licenses.find_notices(docs).collect()]
    assert [(n.license, n.coverage, n.start, n.end) for n in short] == [("MIT", 1.0, 4, 34)]
    assert [n.license for n in long] == ["MIT"] and 0.9 < long[0].coverage < 1 and (long[0].start, long[0].end) == (2, 2 + len(full))
    assert not cut and not none and not any(odd)


def test_every_license_is_told_from_its_siblings(spark):
    templates = licenses.license_templates()
    rng = random.Random(5)
    cases = [(name, text) for name, texts in templates.items() for text in texts]
    # Whole texts with one word in twenty replaced, as a made-up damaged copy.
    damaged = [(n, " ".join(w if rng.random() > 0.05 else "zzz" for w in t.split())) for n, t in cases if len(t) > 1000]
    cases += damaged
    affero = templates["GPL-3.0"][-1].replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General")
    # The whole text of this sibling is unknown, but it ends with its own notice.
    cases += [("AGPL-3.0", affero), (None, "Released under the BSD License."), (None, "Released under the Pine License.")]
    docs = spark.createDataFrame([(i, f"Où ça? {text} fin") for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: [n.license for n in r.notices] for r in licenses.find_notices(docs).collect()}
    assert found == {i: [name] if name else [] for i, (name, _) in enumerate(cases)}


def test_banded_alignment_equals_a_full_one():
    rng = np.random.default_rng(6)
    for _ in range(200):
        template, words = (rng.integers(1, 6, n).astype(np.uint64) for n in rng.integers(1, 25, 2))
        best = np.zeros((len(template) + 1, len(words) + 1), int)
        for i, w in enumerate(template):
            for j, v in enumerate(words):
                best[i + 1, j + 1] = best[i, j] + 1 if w == v else max(best[i, j + 1], best[i + 1, j])
        matched, first, last = licenses.align(template, words, 0, 30)
        assert matched == best[-1, -1]
        if matched:
            # The span alone gives the same match, and neither end can be left out.
            spans = [licenses.align(template, words[a : b + 1], -a, 60)[0] for a, b in ((first, last), (first + 1, last), (first, last - 1))]
            assert spans[0] == matched and max(spans[1:]) < matched


def shingle_set(text):
    words = re.findall(r"[a-z0-9]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_brute_force_groups(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for family in range(25):
        base = invented(words, 120, family).split()
        for copy in range(rng.randrange(1, 9)):
            changed = list(base)
            for _ in range(rng.randrange(0, 5)):
                changed[rng.randrange(120)] = rng.choice(words)
            texts.append(" ".join(changed))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    group = list(range(len(texts)))
    sets = [shingle_set(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and group[i] != group[j]:
                lo, hi = sorted((group[i], group[j]))
                group = [lo if g == hi else g for g in group]
    found = near_copies.group_near_copies(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_copies_of_odd_rows(spark):
    found = near_copies.group_near_copies(odd_rows(spark)).collect()
    assert len(found) == len(ODD_TEXTS) + 2
    group = {r.doc_id: r.component_id for r in found}
    assert group[9] == 8 and all(group[i] == i for i in (0, 1, 2, 3, 4, 5, 6, 7)) and group[None] is None
    assert near_copies.group_near_copies(odd_rows(spark).limit(0)).count() == 0


# All addresses and numbers below are made up.
DISGUISED = {
    "write to jane [at] example [dot] com": "jane [at] example [dot] com",
    "write to jane dot doe at example dot com": "jane dot doe at example dot com",
    "jаne@exаmple.com": "jаne@exаmple.com",
    "plus four nine one seven one five five five zero one nine nine, please": "plus four nine one seven one five five five zero one nine nine",
    "host 192[.]0[.]2[.]7 is down": "192[.]0[.]2[.]7",
    "ask jane.doe at example.com today": "jane.doe at example.com",
    "jane dot doe at example.com": "jane dot doe at example.com",
    "E-mail: jane at mail.example.com.": "jane at mail.example.com",
    "call +4 nine 1 seven 1 five 5 five 0 one 9 nine now": "+4 nine 1 seven 1 five 5 five 0 one 9 nine",
}
NOT_DISGUISED = ["look at example.com", "contact us at example.com", "since 2019 at example.com", "one 1, two 2 and three 3"]


def plain_by_pattern(text):
    patterns = (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    )
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == 0
                or (kind == 1 and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == 2 and 14 <= len(digits) <= 19 and identifiers.passes_luhn(digits))
                or (kind == 3 and 10 <= len(digits) <= 15)
            ):
                yield identifiers.Span(m.start(), kind, m.end())


def test_plain_identifiers_equal_the_patterns():
    rng = random.Random(1)
    parts = ["1", "22", "255", "999", "a", "b.c", "@", "@", ".", ".", "-", " ", "+", "(", ")", "4111 1111 1111 1111", "é"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 25)))
        assert identifiers.plain_spans(text) == sorted(plain_by_pattern(text)), text


def test_disguised_identifiers_map_back_to_the_source(spark):
    docs = spark.createDataFrame([(t,) for t in DISGUISED], "text string")
    for row in identifiers.find_identifiers(docs).collect():
        (span,) = [s for s in row.identifiers if s.disguised]
        assert row.text[span.start : span.end] == DISGUISED[row.text]
    assert not any(identifiers.disguised_spans(text, []) for text in NOT_DISGUISED)
    masked = identifiers.mask_identifiers(spark.createDataFrame([("é a@b.co, +1 555 010 9999!",), ("at the dot",), (None,)], "text string"))
    assert [r.text for r in masked.collect()] == ["é [email], [phone]!", "at the dot", None]
    assert identifiers.mask_identifiers(odd_rows(spark)).count() == len(ODD_TEXTS) + 2
