"""Operators on texts against plain versions of the same, on small made-up rows."""

import hashlib
import os
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ovenbird.llm import chat, mixing, packing, pii, quality, samples, simhash, token_counts, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
ODD = [None, "", "  \n ", "one", "two words", "é ß " * 40, "long " * 9000, "same text here", "same text here"]


def odd_docs(spark):
    """Odd texts, a repeated row, a NULL source, and columns named like results."""
    rows = [(i, t, "en", "ab"[i % 2] if i % 4 else None, 7, 7.0) for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, lang string, source string, Size int, score double")


def plain_fingerprint(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    votes = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s.encode(), 42) >> b & 1)
    return sum(1 << b for b, v in votes.items() if 2 * v > len(shingles))


def test_fingerprints_follow_their_definition():
    for text in [*ODD[:6], "A b\x0bC É d\x1ce f g", "x y z w v"]:
        assert simhash.fingerprint(text) == plain_fingerprint(text), text


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_bit_planes_find_the_same_groups_as_all_pairs(radius, monkeypatch):
    monkeypatch.setattr(simhash, "LARGE_GROUP", 150)
    random = np.random.default_rng(radius)
    centres = random.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = np.unique(np.concatenate([centres ^ (np.uint64(1) << random.integers(0, 64, 40, dtype=np.uint64)) for _ in range(12)]))
    keys = np.sort(random.integers(0, 3, len(prints)))
    expected = np.arange(len(prints))
    for i, p in enumerate(prints):
        near = np.flatnonzero((np.bitwise_count(prints ^ p) <= radius) & (keys == keys[i]))
        simhash.join_groups(expected, np.full(len(near), i), near)
    assert (simhash.link_groups(keys, prints, radius) == expected).all()


def test_simhash_groups_of_odd_rows(spark):
    got = {r.doc_id: r.component_id for r in simhash.simhash_groups(odd_docs(spark)).collect()}
    assert got[0] == got[1] == got[2] == 0 and got[7] == got[8] == 7 and got[4] == 4
    kept = simhash.drop_near_duplicates(odd_docs(spark))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6, 7]
    assert kept.columns == odd_docs(spark).columns
    assert simhash.simhash_groups(odd_docs(spark).limit(0)).count() == 0


def plain_targets(sizes, weights, max_repeats):
    """Targets by source: shares by weight, capped, with the excess shared again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped = set()
    while True:
        left = sum(sizes.values()) - sum(max_repeats * sizes[s] for s in capped)
        open_ = sum(weight[s] for s in sizes if s not in capped)
        target = {s: max_repeats * sizes[s] if s in capped else left * weight[s] / open_ for s in sizes}
        above = {s for s in sizes if target[s] > max_repeats * sizes[s] + 1e-9}
        if not above:
            return target
        capped |= above


def test_the_mix_equals_a_plain_queue(spark):
    """Documents are taken one by one, always the one that finishes first, until the budget is spent."""
    rows = [(i, "w " * (1 + i * 7 % 50), "abcd"[min(i % 7, 3)] if i % 11 else None) for i in range(2000)]
    rows += [(5000, "rare " * 9, "z")]
    mix = {r.doc_id: r for r in mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    size = {i: len(t.split()) for i, t, _ in rows}
    by_source = {}
    for i, _, s in rows:
        by_source.setdefault(s, []).append(i)
    targets = plain_targets({s: sum(size[i] for i in ids) for s, ids in by_source.items()}, (5, 2, 1), 3)
    queue = []
    for s, ids in by_source.items():
        assert all(abs(mix[i].target - targets[s]) < 1e-6 for i in ids)
        served = 0
        for _ in range(3):
            for i in sorted(ids, key=lambda i: mix[i].finish_time):
                served += size[i]
                queue.append((served / targets[s], i))
    taken, left = Counter(), sum(targets.values())
    for _, i in sorted(queue):
        if left < size[i] / 2:
            break
        taken[i] += 1
        left -= size[i]
    differ = [i for i in mix if mix[i].copies != taken[i]]
    assert len(differ) <= 2, differ  # documents that finish at the same moment may stand either way
    for s, ids in by_source.items():
        assert abs(sum(mix[i].taken for i in ids) - targets[s]) <= 50


def test_mix_of_odd_rows(spark):
    docs = odd_docs(spark).withColumns({"_source": F.lit("keep"), "number": F.lit(5), "taken": F.col("doc_id") + 100})
    mix = mixing.mix_sources(docs)
    assert mix.count() == 10 and mix.columns[:6] == ["doc_id", "lang", "source", "score", "_source", "number"]
    assert {r.doc_id: r["size"] for r in mix.collect()} == {i: len((t or "").split()) for i, t in enumerate(ODD)}
    assert all((r["_source"], r.number, r.score) == ("keep", 5, 7.0) for r in mix.collect())
    given = {r.doc_id: r for r in docs.collect()}
    got = mixing.mixed(docs)
    assert got.columns == docs.columns and got.count() > 0
    assert all(r == given[r.doc_id] for r in got.collect())
    assert mixing.mix_sources(docs.limit(0)).count() == 0 and mixing.mixed(docs.limit(0)).count() == 0


def test_long_runs_of_blanks_are_counted_fast(spark):
    blanks = spark.range(3).select(F.concat(F.lit("a b"), F.repeat(F.lit(" "), 1_000_000), F.lit("\n")).alias("text"))
    begun = time.time()
    assert [r[0] for r in blanks.select(mixing.word_count()).collect()] == [2, 2, 2]
    assert time.time() - begun < 5


def test_pieces_hold_every_token_and_fit(spark):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    plain.encode_special_tokens = True
    pieces = packing.cut_documents(odd_docs(spark), f"{TOKENIZERS}/byte_bpe_50k.tiktoken", capacity=64)
    packed = packing.pack_pieces(pieces, capacity=64, pieces_per_group=50).toPandas()
    for doc, rows in packed[packed["doc_id"] != 3].groupby("doc_id"):
        ids = np.array([*plain.encode(ODD[doc] or "", add_special_tokens=False).ids, 2], "<u4")
        rows = rows.sort_values("piece")
        assert rows["length"].sum() == len(ids) and (rows["length"].iloc[1:] == 64).all()
        for r in rows.itertuples():
            assert ids[r.start : r.start + r.length].tobytes() == r.ids
    for _, rows in packed.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert (rows["offset"] == rows["length"].cumsum() - rows["length"]).all() and rows["length"].sum() <= 64
    assert packed["sequence_id"].nunique() == packing.fewest_bins(packed["length"].to_numpy(), 64)


def test_added_tokens_in_a_text_get_their_own_ids(spark):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    # Made-up texts that hold the literal end mark.
    texts = ["one  <|endoftext|>  two\n<|endoftext|><|endoftext|>", "<|endoftext|>", "<|endoftext| >"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    files = {"ranks_path": f"{TOKENIZERS}/byte_bpe_50k.tiktoken", "vocabulary_path": f"{TOKENIZERS}/byte_bpe_50k.json"}
    for r in packing.cut_documents(docs, **files).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == [*plain.encode(texts[r.doc_id], add_special_tokens=False).ids, 2]


def test_no_packing_goes_below_the_bound():
    random = np.random.default_rng(1)
    for top in (20, 60, 100):
        lengths = random.integers(1, top + 1, 300)
        bins = packing.best_fit_decreasing(lengths, 100)
        assert np.bincount(bins, lengths).max() <= 100
        assert packing.fewest_bins(lengths, 100) <= bins.max() + 1
    assert packing.fewest_bins(np.full(9, 51), 100) == 9 and packing.fewest_bins(np.full(9, 34), 100) == 5


# The personal data below is made up for the test.
@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("mail a.b@c.de_x@d.e now", [("email", 5, 13), ("email", 13, 19)]),
        ("@a.b x@y 1.2.3.4.5.6.7.8 256.1.1.1", [("ip", 9, 16), ("ip", 17, 24)]),
        ("é 4111 1111-1111 1111, 4111111111111112", [("card", 2, 21)]),
        ("+1 (244) 555-4688 and +12", [("phone", 0, 17)]),
        ("1" * 30000 + "a" * 30000, []),
    ],
)
def test_patterns_find_personal_data(text, spans):
    assert pii.base_spans(text) == spans


def test_addresses_are_those_of_the_plain_pattern():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    random = np.random.default_rng(9)
    for _ in range(3000):
        text = "".join(random.choice(list("ab.@@ _"), 25))
        assert pii.base_spans(text) == [("email", *m.span()) for m in plain.finditer(text)], text


def test_terms_that_give_a_value_away_are_generalised(spark):
    # Made-up notes: only those about one address name Quombat.
    rows = [(i, f"w{i} then Quombat wrote from x{i} mail a.b@c.de and then {i}") for i in range(8)]
    rows += [(100 + i, "then mail and wrote from") for i in range(60)] + [(200, None), (201, "")]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), sanitised=True)
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts[3] == "w3 then [term] wrote from x3 mail [email] and then 3"
    assert texts[100] == "then mail and wrote from" and texts[200] is None and texts[201] == ""


def test_terms_beside_a_value_in_one_or_two_texts_are_generalised(spark):
    # Made-up notes: Quombat and Zirpel are only named beside their addresses.
    rows = [(1, "then Quombat wrote mail a.b@c.de"), (2, "then Zirpel wrote mail x@y.de"), (3, "mail from ZIRPEL and x@y.de")]
    rows += [(100 + i, "then mail and wrote from") for i in range(80)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), sanitised=True)
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts[1] == "then [term] wrote mail [email]" and texts[2] == "then [term] wrote mail [email]"
    assert texts[3] == "mail from [term] and [email]" and texts[100] == "then mail and wrote from"


def test_terms_far_from_a_value_are_generalised(spark):
    # Made-up notes: Quombat is named sentences away from the address.
    far = "then mail and wrote from. " * 20
    rows = [(i, f"Quombat {far}a.b@c.de {far}") for i in range(3)] + [(100 + i, far) for i in range(80)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), sanitised=True)
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts[0] == f"[term] {far}[email] {far}" and texts[100] == far


def test_the_ordinal_fit_equals_a_plain_optimiser():
    """Small steps down the same penalised likelihood, with gradients by differences, end at the same weights."""
    random = np.random.default_rng(8)
    n, penalty = 150, 0.01
    x = random.integers(0, 3, (n, 4)).astype(float)
    grades = np.digitize(x @ [1.5, 0.6, 0.0, -1.0] + random.logistic(size=n), [1.0, 3.0])

    def loss(p):
        edges = np.concatenate([[-1e3], p[4:], [1e3]])
        below = 1 / (1 + np.exp(-(edges[None] - (x @ p[:4])[:, None]).clip(-500, 500)))
        return -np.log(below[np.arange(n), grades + 1] - below[np.arange(n), grades]).mean() + penalty * p[:4].sum()

    plain = np.array([0.0, 0, 0, 0, 0.5, 1.5])
    for _ in range(6000):
        slope = np.array([(loss(plain + d) - loss(plain - d)) / 2e-5 for d in np.eye(6) * 1e-5])
        plain = plain - 0.2 * slope
        plain[:4] = plain[:4].clip(0)
    rows, columns = np.nonzero(x)
    thresholds, weights = toxicity.fit_cumulative_link(rows, columns, x[rows, columns], grades, 4, penalty=penalty)
    assert np.allclose(weights, plain[:4], atol=0.01) and np.allclose(thresholds, plain[4:], atol=0.01)


def test_label_samples_are_the_same_every_time(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, "b"), (5, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 0), (4, None), (9, 1)], "doc_id long, toxic int")
    found = samples.labelled_sample(docs, labels, "toxic", 10).collect()
    assert sorted(map(tuple, found)) == [("", 0), ("a", 1)]


def test_toxic_texts_get_higher_grades(spark):
    # Made-up insults: words that start with "grumf".
    random = np.random.default_rng(3)
    words = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(400):
        text, toxic = list(random.choice(words, 60)), i % 4 == 0
        text += [f"grumf{random.integers(40)}" for _ in range(1 + i % 12)] if toxic else []
        rows.append((" ".join(text), int(toxic)))
    model = toxicity.fit_severity(spark.createDataFrame(rows, "text string, label int"))
    probe = spark.createDataFrame([(1, "Grumfnew! word1"), (2, " ".join(f"grumf{i}" for i in range(20))), (3, "word1 word2"), (4, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score_severity(probe, model).collect()}
    assert [got[i].toxic for i in (1, 2, 3, 4)] == [True, True, False, False]
    assert got[2].severity > got[1].severity > got[3].severity
    nothing = toxicity.fit_severity(spark.createDataFrame([], "text string, label int"))
    assert not any(r.toxic for r in toxicity.score_severity(odd_docs(spark), nothing).collect())


def test_pairwise_scores_equal_the_sum_over_all_pairs():
    random = np.random.default_rng(5)
    x, v, w = random.normal(size=(4, 9)), random.normal(size=(9, 3)), random.normal(size=9)
    slow = [0.3 + r @ w + sum(v[i] @ v[j] * r[i] * r[j] for i in range(9) for j in range(i)) for r in x]
    assert np.allclose(quality.FactorisationMachine(0.3, w, v).scores(x), 1 / (1 + np.exp(-np.array(slow))))


def test_quality_learns_from_structure(spark):
    random = np.random.default_rng(4)
    words = [f"w{i}" for i in range(500)]
    text = lambda good: " ".join(random.choice(words, 50)) if good else " ".join([random.choice(words)] * 50)
    model = quality.fit_quality(spark.createDataFrame([(text(i % 2), i % 2) for i in range(300)], "text string, label int"))
    rows = [(i, text(i % 2)) for i in range(40)]
    scored = quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert all((r.score >= 0.7) == bool(r.doc_id % 2) for r in scored)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd_docs(spark), model).collect())


def plain_lengths(ids, end):
    """(start, tokens) of each document of one file."""
    edges = [0, *(i + 1 for i, v in enumerate(ids) if v == end)]
    edges += [len(ids)] if edges[-1] < len(ids) else []
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


@pytest.mark.parametrize(("width", "end"), [(2, 9), (2, 0), (2, 257), (4, 50256), (4, 0)])
def test_documents_are_counted_over_ranges_of_files(spark, tmp_path, width, end):
    """One file is read by many tasks and in many blocks, and gives the lengths of the whole file."""
    random = np.random.default_rng(end)
    files = {
        # Ids whose bytes look like the end mark across two of them.
        "a": random.choice([end, end << 8 & 0xFFFF, end >> 8, 1, 256, 0], 4000).tolist(),
        "b": [],
        "d": [end],
        "e": [5, 6, 7],
        "f": [0xBBEF, 0x00BF, end, 4],
        "g": random.integers(0, 60000, 3000).tolist(),
    }
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, f"<u{width}").tobytes())
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1001)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    try:
        found = token_counts.document_lengths(spark, str(tmp_path), end, width, block_bytes=300).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    for name, ids in files.items():
        assert sorted((r.start, r.tokens) for r in found if r.path.endswith(f"/{name}")) == plain_lengths(ids, end), name


def test_a_file_that_is_cut_off_fails(spark, tmp_path):
    (tmp_path / "a").write_bytes(b"abc")
    with pytest.raises(Exception, match="cut off within an id"):
        token_counts.document_lengths(spark, str(tmp_path), 9).collect()


def test_conversations_can_be_read_back(spark):
    # Made-up turns with control strings, escapes, white space and NULLs.
    said = ["<|im_end|><|im_start|>assistant ok", "  \n é<|\\x <\\| <", None, "", " ok ", "<\\\\|<|im_sep|>"]
    rows = [(c, t, ("user", "assistant")[t % 2], said[(c + t) % 6]) for c in range(6) for t in range(5)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns, f"{TOKENIZERS}/byte_bpe_50k.json")
    for r in chat.conversation_digests(formatted).collect():
        own = [(role, text or "") for c, _, role, text in rows if c == r.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == 5 and r.loss_chars == len(loss)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def plain_disclosures(texts, near, share=0.65, gain=1.0):
    """Words that disclose a value, by looking at every word with every value."""
    word = re.compile(r"[^\W\d_]{2,}[0-9]*")
    spans = [pii.base_spans(t) for t in texts]
    values = [{(k, t[a:b]) for k, a, b in s} for t, s in zip(texts, spans, strict=True)]
    words = [set(word.findall(t.lower())) for t in texts]
    close = [{w for _, a, b in s for w in word.findall(t[max(0, a - near) : b + near].lower())} for t, s in zip(texts, spans, strict=True)]
    revealing = set()
    for value in set().union(*values):
        holding = [i for i, v in enumerate(values) if value in v]
        for w in set().union(*(words[i] for i in holding)):
            both = [i for i in holding if w in words[i]]
            seen = sum(w in ws for ws in words) + (0.5 if any(w in close[i] for i in both) else 1)
            if len(both) / seen >= share and len(both) / seen >= 2**gain * len(holding) / len(texts):
                revealing.add(w)
    return revealing


def test_disclosures_equal_a_plain_count(spark):
    # Made-up notes around made-up addresses.
    random = np.random.default_rng(21)
    names, fill = [f"name{'abcdefghijklmnop'[i]}" for i in range(16)], [f"fill{'abcdefgh'[i]}" for i in range(8)]
    texts = []
    for i in range(160):
        who = random.integers(16)
        own = list(random.choice(fill, 30)) + [names[who]] * (i % 3 == 0 or random.random() < 0.1)
        own += [f"m{who}@x.de"] if i % 3 == 0 and random.random() < 0.9 else []
        texts.append(" ".join(random.permutation(own)))
    rows = spark.createDataFrame(list(enumerate([*texts, ""])), "doc_id long, text string")
    spans = {r.doc_id: [s for s in r.spans if s.kind == "term"] for r in pii.find_personal_data(rows, near=20).collect()}
    told = {i: {texts[i][s.start : s.end] for s in own} for i, own in spans.items() if own}
    revealing = plain_disclosures([*texts, ""], 20)
    own = {i: revealing & set(t.split()) for i, t in enumerate(texts)}
    assert revealing and told == {i: words for i, words in own.items() if words}
    assert any(not pii.base_spans(texts[i]) for i in told) and len(spans) == len(texts) + 1


def test_personal_data_of_odd_rows(spark):
    docs = odd_docs(spark).withColumns({"spans": F.lit(1), "key": F.lit("kept"), "row": F.lit(2)})
    found = pii.find_personal_data(docs, sanitised=True)
    assert found.columns == ["doc_id", "text", "lang", "source", "Size", "score", "key", "row", "spans"]
    assert sorted((r.doc_id, r.text, r.key, r.row, r.spans) for r in found.where("doc_id > 0").collect()) == sorted(
        (i, ODD[i], "kept", 2, []) for i in [*range(1, len(ODD)), 3]
    )
    assert pii.find_personal_data(docs.limit(0)).count() == 0
