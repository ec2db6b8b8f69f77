"""Vector codes, token alignment and toxicity against plain versions on small tables."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from flightlens.llm import queries, token_pairs, toxicity, vector_codes


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """Every part against every entry, in Python integers."""
    kept = [(k, [int(np.floor(256 * x)) for x in v], label) for k, v, label in rows if v and all(x is not None and np.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = {k: [v[i * width : (i + 1) * width] for i in range(parts)] for k, v, _ in kept}
    books = [[cut[k][i] for k in sorted(cut)[:entries]] for i in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), j) for j, entry in enumerate(book))

    for _ in range(rounds):
        for i, book in enumerate(books):
            members = defaultdict(list)
            for v in cut.values():
                members[nearest(v[i], book)[1]].append(v[i])
            for j, found in members.items():
                book[j] = [sum(x) // len(found) for x in zip(*found)]
    found = {k: [nearest(v[i], books[i]) for i in range(parts)] for k, v in cut.items()}
    errors = {k: sum(d for d, _ in v) for k, v in found.items()}
    by_label = Counter()
    for k, _, label in kept:
        by_label[label] += errors[k]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {(k, "".join(f"{j:02x}" for _, j in found[k]), errors[k], by_label[label], digest) for k, _, label in kept}


def write_vectors(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")


@pytest.mark.parametrize("n", [300, 20])
def test_vector_codes_equal_those_of_a_full_search(spark, tmp_path, n):
    rng = np.random.default_rng(n)
    points = rng.normal(0, 0.2, (n, 64)).astype(np.float32)
    points[5:9] = points[4]  # repeated vectors: ties between entries
    rows = [(3 * i + 1, p.tolist(), None if i % 7 == 0 else i % 2) for i, p in enumerate(points)]
    rows += [(2, None, 1), (5, [None] + [0.1] * 63, 1), (8, [float("nan")] * 64, 0), (11, [float("-inf")] * 64, 0), (14, [0.0] * 64, 0)]
    write_vectors(spark, tmp_path, rows)
    found = queries.vector_compression(spark, str(tmp_path)).collect()
    assert len(found) == n + 1
    assert {tuple(r) for r in found} == plain_codes(rows)


def test_no_vectors_give_no_codes(spark, tmp_path):
    write_vectors(spark, tmp_path, [])
    assert queries.vector_compression(spark, str(tmp_path)).collect() == []


def test_the_search_returns_the_lowest_of_equally_near_entries():
    rng = np.random.default_rng(1)
    parts, entries = rng.integers(-3, 4, (2000, 3)), rng.integers(-3, 4, (40, 3))
    gaps = ((parts[:, None] - entries) ** 2).sum(2)
    found, distance = vector_codes.nearest_entries(parts, entries)
    assert (found == gaps.argmin(1)).all() and (distance == gaps.min(1)).all()


def plain_alignment(texts):
    """Token occurrences compared one by one; returns a row per text."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    alphabet = token_pairs.byte_alphabet()
    rows, counts = [], Counter()
    for text in texts:
        a = [(i, bytes(alphabet[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()) for i in b_model.encode(text or "") for p in [b_model.id_to_piece(i)]]
        whole = b" " + (text or "").encode()
        if not text or any(b"".join(x for _, x in side) != whole for side in (a, b)):
            rows.append(None)
            continue
        groups, links, left, right, i, j, at_a, at_b = [], [], [], [], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at_a <= at_b:
                at_a += len(a[i][1])
                left.append(a[i][0])
                i += 1
            else:
                at_b += len(b[j][1])
                right.append(b[j][0])
                j += 1
            if at_a == at_b:
                links.append((left[-1], right[-1]))
                groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                left, right = [], []
        counts.update(links)
        rows.append((len(a), len(b), groups, links))
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [
        (r[0], r[1], len(r[2]), len(r[3]), sum(counts[x] == highest[x[1]] for x in r[3]), sum(counts[x] for x in r[3]), hashlib.sha256(";".join(r[2]).encode()).hexdigest())
        if r
        else (0, 0, 0, 0, 0, 0, "")
        for r in rows
    ]


def test_alignment_equals_a_walk_over_single_tokens(spark, tmp_path, odd_dir):
    odd = [
        None, "", " ", "  two  spaces ", "a", "a", "a", "line\r\nbreaks\n\n\t", "▁ marks become spaces", "naïve café 東京 🙂🙂", "<|endoftext|> <s> </s> <unk> <0x41>",
        "x" * 5000, "nul\x00byte", "é combining", "The same words, again. " * 40,
    ]
    texts = odd + [r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").orderBy("doc_id").limit(150).collect()]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, digest string")
    table.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in queries.token_alignment(spark, str(tmp_path)).collect()}
    assert [found[i] for i in range(len(texts))] == plain_alignment(texts)
    assert found[4][0] and not found[8][0]


def test_no_documents_give_no_alignment(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.token_alignment(spark, str(tmp_path)).collect() == []


def insults_and_texts(seed, n):
    """Made-up words for the test; every third text holds one of a few insults, some misspelled."""
    rng = random.Random(seed)
    syllables = ["ba", "ko", "ri", "tun", "mel", "sa", "vo", "pek", "li", "dro"]
    texts = []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 400))]
        if i % 3 == 0:
            insult = rng.choice(["grimblewort", "snarfletoad", "quagmuffin"])
            words.insert(rng.randrange(len(words)), insult)
        texts.append(" ".join(words))
    return texts, np.array([float(i % 3 == 0) for i in range(n)])


def test_toxicity_finds_insults_also_misspelled_ones():
    model = toxicity.fit_texts(*insults_and_texts(1, 600))
    texts, toxic = insults_and_texts(2, 300)
    scores = np.array([model.score(t) for t in texts])
    assert (scores[toxic == 1] >= 0.3).mean() >= 0.95 and (scores[toxic == 0] >= 0.3).mean() <= 0.05
    misspelled = [t.replace("wort", "wurt").replace("snar", "znar").replace("muffin", "mufin") for t in texts]
    assert np.mean([model.score(t) >= 0.3 for t, y in zip(misspelled, toxic) if y]) >= 0.9


def test_passages_of_a_long_text_are_those_of_its_parts():
    """A text of several stretches: the insult is found wherever it stands."""
    values = np.zeros(toxicity.BUCKETS)
    values[np.unique(toxicity.ngrams(toxicity.code_points("grimblewort"))[0])] = 100.0
    filler = "ba ko ri tun " * (3 * toxicity.STRETCH // 13)
    low = toxicity.worst_passage(filler, values)[0]
    for at in (0, toxicity.STRETCH - 5, toxicity.STRETCH, 2 * toxicity.STRETCH + 700, len(filler)):
        high, half = toxicity.worst_passage(f"{filler[:at]} grimblewort {filler[at:]}", values)
        assert high > low + 5 and abs(half * toxicity.HALF - at) <= 2 * toxicity.HALF


def test_toxicity_of_odd_rows(spark, tmp_path):
    rows = [(0, None, "x"), (1, "", "x"), (2, "?!", "x"), (3, "fine words", "x"), (3, "fine words", "x"), (None, "fine words", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, score string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(3, None), (None, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = queries.document_toxicity(spark, str(tmp_path)).collect()
    assert [r.score for r in found] == [0.5] * 6


def test_held_out_toxicity(spark, sf001):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    found = [(r.score, labels[r.doc_id]) for r in queries.document_toxicity(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    toxic, clean = ([s for s, y in found if y == wanted] for wanted in (1, 0))
    assert np.mean([(a > b) + (a == b) / 2 for a in toxic for b in clean]) >= 0.8
